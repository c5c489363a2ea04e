-- uses: compared_sports
SELECT athlete_id, log_year, shown AS sport,
    seconds / 3600 AS hours,
    CASE WHEN sum(seconds) OVER its_year > 0 THEN seconds / sum(seconds) OVER its_year * 100 END
        AS share_pct
FROM (
    SELECT athlete_id, log_year, shown,
        sum(if(if(is_kept, sport, 'Other') = shown, seconds, 0)) AS seconds
    FROM compared_sports GROUP BY ALL
)
WINDOW its_year AS (PARTITION BY athlete_id, log_year)
