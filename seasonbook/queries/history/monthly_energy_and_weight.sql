-- uses: year_days, read_daily_weights
SELECT *,
    last_kg - lag(last_kg) OVER (PARTITION BY athlete_id, log_year ORDER BY month_no) AS change_kg
FROM (
    SELECT d.athlete_id, log_year, month(calendar_date)::INT AS month_no,
        sum(active_calories) AS active_calories,
        sum(d.active_calories + coalesce(resting_kcal, 2450)) AS total_calories,
        avg(weight_kg) AS mean_kg,
        arg_max(weight_kg, weigh_date) AS last_kg
    FROM year_days d
    LEFT JOIN athlete_settings s ON s.athlete_id = d.athlete_id
    LEFT JOIN read_daily_weights w
        ON w.athlete_id = d.athlete_id AND weigh_date = calendar_date AND weight_kg > 0
    GROUP BY 1, 2, 3
)
