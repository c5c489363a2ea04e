-- uses: clean_log
SELECT athlete_id, log_year, highlight, seq, activity_date, sport, record_value
FROM (
    SELECT *,
        unnest(['longest', 'farthest', 'most_calories']) AS highlight,
        unnest([duration / 3600, if(distance > 0, distance / 1000, NULL), calories]) AS record_value
    FROM clean_log
)
WHERE record_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, log_year, highlight ORDER BY record_value DESC, seq) = 1
