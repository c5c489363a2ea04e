-- uses: landed_log
-- Totals, records and streaks of each athlete-year, from the log or else from an export.
WITH totals AS (
    SELECT athlete_id, log_year,
        count(*) AS activities,
        coalesce(sum(duration), 0) / 3600 AS hours,
        sum(distance) / 1000 AS distance_km,
        sum(elevation_gain) AS elevation_m,
        sum(calories) AS calories,
        max(duration) / 3600 AS longest_hours,
        max(distance) FILTER (distance > 0) / 1000 AS farthest_km,
        max(calories) AS most_calories,
        max(average_speed * 3.6) FILTER (sport = 'Cycling' AND distance >= 50000) AS fastest_kmh
    FROM landed_log GROUP BY ALL
), days AS (
    SELECT athlete_id, log_year, activity_date, count(sport) > 0 AS is_active
    FROM (
        SELECT athlete_id, log_year, unnest(generate_series(
            make_date(log_year, 1, 1), make_date(log_year, 12, 31), INTERVAL 1 DAY
        ))::DATE AS activity_date
        FROM totals
    ) LEFT JOIN landed_log USING (athlete_id, log_year, activity_date)
    GROUP BY ALL
), runs AS (
    SELECT athlete_id, log_year, is_active, run, count(*) AS days
    FROM (
        SELECT *, dayofyear(activity_date) - row_number() OVER (
            PARTITION BY athlete_id, log_year, is_active ORDER BY activity_date) AS run
        FROM days
    ) GROUP BY ALL
)
SELECT * FROM totals JOIN (
    SELECT athlete_id, log_year,
        sum(if(is_active, 0, days))::INT AS rest_days,
        max(if(is_active, days, 0))::INT AS longest_active_streak,
        max(if(is_active, 0, days))::INT AS longest_off_streak
    FROM runs GROUP BY ALL
) USING (athlete_id, log_year)
