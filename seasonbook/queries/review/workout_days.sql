-- uses: clean_log
SELECT athlete_id, log_year, activity_date, sum(calories) AS calories
FROM clean_log
GROUP BY athlete_id, log_year, activity_date
HAVING sum(calories) > 0
