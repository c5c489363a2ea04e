-- uses: clean_log
SELECT grain,
    if(grain = 'total', 0, log_year) AS log_year,
    if(grain IN ('month', 'sport'), sport, 'All') AS sport,
    if(grain = 'month', month(start_time), 0)::INT AS month_no,
    count(*) AS activities,
    count(DISTINCT athlete_id) AS athletes,
    sum(seconds) / 3600 AS hours,
    sum(calories) AS calories
FROM (SELECT *, unnest(['month', 'sport', 'year', 'total']) AS grain FROM clean_log)
GROUP BY 1, 2, 3, 4
