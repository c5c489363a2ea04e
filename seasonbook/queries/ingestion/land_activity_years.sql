-- uses: parsed_log, earliest_exports, exported_activities
SELECT athlete_id, log_year, export_id,
    count(seq) AS activities,
    coalesce(sum(duration), 0) AS duration_s,
    coalesce(sum(distance), 0) AS distance_m,
    coalesce(sum(calories), 0) AS calories
FROM (
    SELECT athlete_id, log_year, NULL::BIGINT AS export_id, seq, duration, distance, calories
    FROM parsed_log
    UNION ALL
    SELECT athlete_id, log_year, export_id, element_no, duration, distance, calories
    FROM earliest_exports
    LEFT JOIN exported_activities USING (export_id, athlete_id, log_year)
    ANTI JOIN activity_log USING (athlete_id, log_year)
)
GROUP BY ALL
