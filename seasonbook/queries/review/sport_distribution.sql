-- uses: clean_log
SELECT athlete_id, log_year, shown AS sport,
    sum(seconds) / 3600 AS hours,
    CASE WHEN year_seconds > 0 THEN sum(seconds) / year_seconds * 100 END AS share_pct,
    row_number() OVER (
        PARTITION BY athlete_id, log_year ORDER BY sum(seconds) DESC, shown)::INT AS sport_rank
FROM (
    SELECT *,
        sum(seconds) OVER (PARTITION BY athlete_id, log_year) AS year_seconds,
        sum(seconds) OVER (PARTITION BY athlete_id, log_year, sport) AS sport_seconds,
        if(year_seconds > 0 AND sport_seconds / year_seconds >= 0.05, sport, 'Other') AS shown
    FROM clean_log
)
GROUP BY athlete_id, log_year, shown, year_seconds
