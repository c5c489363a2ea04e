-- uses: clean_log
SELECT log_year, sport,
    row_number() OVER (PARTITION BY log_year, sport ORDER BY sum(seconds) DESC, athlete_id)::INT
        AS place,
    athlete_id,
    sum(seconds) / 3600 AS hours,
    sum(distance) / 1000 AS distance_km,
    count(*) AS activities
FROM clean_log
GROUP BY log_year, sport, athlete_id
QUALIFY place <= 10
