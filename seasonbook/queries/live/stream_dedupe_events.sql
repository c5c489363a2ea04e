-- uses: listed_entries
SELECT athlete_id, event_id, fetched_at AS first_fetched_at, end_ts, summary
FROM listed_entries
WHERE end_ts > fetched_at - INTERVAL 168 HOURS
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, event_id ORDER BY fetched_at, page_id, entry_no) = 1
