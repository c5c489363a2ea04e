SELECT athlete_id, event_id,
    bool_and(attempt_id IS NOT NULL) AS newly_recorded,
    count(DISTINCT attempt_id) AS successes,
    min(attempted_at) AS first_success_at
FROM (
    SELECT * FROM sync_ledger
    UNION ALL BY NAME
    SELECT * FROM upload_results WHERE status_code BETWEEN 200 AND 299
)
GROUP BY athlete_id, event_id
