-- uses: clean_log
SELECT athlete_id, activity_date + days_later AS last_date,
    count(*) AS activities,
    sum(calories) AS active_calories,
    sum(calories) / 14 + 2450 AS mean_daily_calories
FROM (SELECT *, unnest(range(14))::INT AS days_later FROM clean_log)
GROUP BY ALL
