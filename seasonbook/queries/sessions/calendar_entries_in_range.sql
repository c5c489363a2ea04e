-- uses: listed_entries
SELECT page_id, entry_no, athlete_id, event_id, summary, start_ts, end_ts
FROM listed_entries
WHERE timing = 'timed'
    AND end_ts > TIMESTAMPTZ '2025-03-01 00:00:00Z' AND start_ts < TIMESTAMPTZ '2025-03-31 23:59:59Z'
