-- uses: clean_log
SELECT athlete_id, log_year, sport, month_no,
    strftime(make_date(2000, month_no, 1), '%b') AS month_name,
    sum(if(month(start_time) = month_no, seconds, 0)) / 3600 AS hours
FROM (SELECT *, unnest(range(1, 13))::INT AS month_no FROM clean_log)
GROUP BY athlete_id, log_year, sport, month_no
