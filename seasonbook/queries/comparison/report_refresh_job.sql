-- uses: clean_log, latest_exports, exported_activities
WITH sides AS (
    SELECT false AS is_after, athlete_id, log_year, seconds FROM clean_log
    UNION ALL
    SELECT true, athlete_id, log_year, seconds
    FROM clean_log ANTI JOIN latest_exports USING (athlete_id, log_year)
    UNION ALL
    SELECT true, athlete_id, log_year, coalesce(duration, 0)
    FROM exported_activities SEMI JOIN latest_exports USING (export_id)
    WHERE start_time IS NOT NULL
),
reports AS (
    SELECT is_after, athlete_id, log_year::VARCHAR AS period, count(*) AS n, sum(seconds) AS seconds
    FROM sides GROUP BY ALL
    UNION ALL
    SELECT is_after, athlete_id, '2024_vs_2025', count(*), sum(seconds)
    FROM sides WHERE log_year IN (2024, 2025)
    GROUP BY ALL HAVING count(DISTINCT log_year) = 2
)
SELECT athlete_id, period,
    CASE
        WHEN bool_and(is_after) THEN 'created'
        WHEN NOT bool_or(is_after) THEN 'removed'
        WHEN EXISTS (
            FROM latest_exports x
            WHERE x.athlete_id = reports.athlete_id
                AND list_contains(string_split(period, '_vs_'), x.log_year::VARCHAR)
        ) THEN 'rebuilt'
        ELSE 'kept'
    END AS outcome,
    max(n) FILTER (NOT is_after) AS activities_before,
    max(n) FILTER (is_after) AS activities_after,
    max(seconds) FILTER (NOT is_after) / 3600 AS hours_before,
    max(seconds) FILTER (is_after) / 3600 AS hours_after
FROM reports
GROUP BY athlete_id, period
