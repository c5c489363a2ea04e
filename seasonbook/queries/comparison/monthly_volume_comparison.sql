-- uses: compared_log
SELECT athlete_id, month_no,
    strftime(make_date(2000, month_no, 1), '%b') AS month_name,
    sum(if(log_year = 2024 AND month(start_time) = month_no, seconds, 0)) / 3600 AS hours_1,
    sum(if(log_year = 2025 AND month(start_time) = month_no, seconds, 0)) / 3600 AS hours_2
FROM (SELECT *, unnest(range(1, 13))::INT AS month_no FROM compared_log)
GROUP BY athlete_id, month_no
