-- uses: compared_log
SELECT *, sum(hours_1) OVER so_far AS cumulative_1, sum(hours_2) OVER so_far AS cumulative_2
FROM (
    SELECT d.athlete_id, day_of_year,
        sum(if(log_year = 2024, seconds, 0)) / 3600 AS hours_1,
        sum(if(log_year = 2025, seconds, 0)) / 3600 AS hours_2
    FROM (
        SELECT athlete_id, unnest(range(1, 366))::INT AS day_of_year
        FROM (SELECT DISTINCT athlete_id FROM compared_log)
    ) d
    LEFT JOIN compared_log a ON a.athlete_id = d.athlete_id AND dayofyear(start_time) = day_of_year
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY athlete_id ORDER BY day_of_year)
