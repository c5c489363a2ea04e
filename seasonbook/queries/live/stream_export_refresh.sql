-- uses: latest_exports, exported_activities
SELECT athlete_id, log_year, export_id,
    count(element_no) AS activities,
    coalesce(sum(duration), 0) AS duration_s,
    coalesce(sum(calories), 0) AS calories
FROM latest_exports LEFT JOIN exported_activities USING (export_id, athlete_id, log_year)
GROUP BY athlete_id, log_year, export_id
