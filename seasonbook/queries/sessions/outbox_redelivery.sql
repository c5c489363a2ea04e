-- uses: session_sync_job, upload_retry_backlog
SELECT athlete_id, event_id, failures, last_attempt_id,
    activity_name, start_time_local, duration, calories
FROM session_sync_job
JOIN upload_retry_backlog USING (athlete_id, event_id)
JOIN (
    SELECT athlete_id, event_id,
        last(attempt_id ORDER BY attempted_at, attempt_id) AS last_attempt_id
    FROM upload_results GROUP BY ALL
) USING (athlete_id, event_id)
