-- uses: clean_log
SELECT type_key,
    count(*) AS activities,
    count(DISTINCT athlete_id) AS athletes,
    sum(seconds) / 3600 AS hours,
    min(log_year) AS first_year,
    max(log_year) AS last_year,
    row_number() OVER (ORDER BY sum(seconds) DESC, type_key)::INT AS key_rank
FROM (
    SELECT coalesce(type_key, '') AS type_key, athlete_id, log_year, seconds
    FROM clean_log ANTI JOIN sport_labels USING (type_key)
)
GROUP BY type_key
