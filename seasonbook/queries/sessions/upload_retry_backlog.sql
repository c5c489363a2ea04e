SELECT athlete_id, event_id,
    count(*) AS failures,
    min(attempted_at) AS first_attempt_at,
    max(attempted_at) AS last_attempt_at,
    last(status_code ORDER BY attempted_at, attempt_id) AS last_status_code,
    last(error_text ORDER BY attempted_at, attempt_id) AS last_error_text
FROM (SELECT DISTINCT * FROM upload_results) ANTI JOIN sync_ledger USING (athlete_id, event_id)
GROUP BY athlete_id, event_id
HAVING count(*) FILTER (status_code BETWEEN 200 AND 299) = 0
