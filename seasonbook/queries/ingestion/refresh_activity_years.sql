-- uses: parsed_log, stream_export_refresh
SELECT athlete_id, log_year,
    CASE WHEN export_id IS NULL THEN 'kept' WHEN logged IS NULL THEN 'inserted' ELSE 'replaced' END
        AS outcome,
    export_id,
    coalesce(logged, 0) AS rows_before,
    coalesce(activities, logged) AS rows_after,
    coalesce(duration_s, seconds, 0) AS duration_s
FROM (
    SELECT athlete_id, log_year, count(*) AS logged, sum(duration) AS seconds
    FROM parsed_log GROUP BY ALL
) FULL JOIN stream_export_refresh USING (athlete_id, log_year)
