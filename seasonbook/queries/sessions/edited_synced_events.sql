-- uses: listed_entries
SELECT athlete_id, event_id,
    start_ts IS DISTINCT FROM first_value(start_ts) OVER listed
        OR end_ts IS DISTINCT FROM first_value(end_ts) OVER listed AS time_changed,
    summary IS DISTINCT FROM first_value(summary) OVER listed AS title_changed,
    first_value(start_ts) OVER listed AS old_start_ts,
    start_ts AS new_start_ts,
    end_ts AS new_end_ts,
    summary AS new_summary
FROM listed_entries SEMI JOIN sync_ledger USING (athlete_id, event_id)
WINDOW listed AS (PARTITION BY athlete_id, event_id ORDER BY fetched_at, page_id, entry_no)
QUALIFY lead(page_id) OVER listed IS NULL AND (time_changed OR title_changed)
