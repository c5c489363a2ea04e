-- uses: listed_entries
SELECT page_id, entry_no, athlete_id, fetched_at, event_id, summary, start_ts, end_ts, timing
FROM listed_entries
