-- uses: clean_log
WITH spans AS (
    SELECT athlete_id, log_year, seq, duration,
        epoch_us(start_time) AS first_us, first_us + (duration * 1e6)::BIGINT AS last_us
    FROM clean_log WHERE duration > 0
), marked AS (
    SELECT *, coalesce(first_us > max(last_us) OVER (
        PARTITION BY athlete_id, log_year ORDER BY first_us, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM spans
), merged AS (
    SELECT athlete_id, log_year, block,
        sum(duration) AS logged, max(last_us) - min(first_us) AS covered, count(*) AS size
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY athlete_id, log_year ORDER BY first_us, seq)
            AS block
        FROM marked
    ) GROUP BY ALL
)
SELECT athlete_id, log_year,
    sum(logged) / 3600 AS logged_hours,
    sum(covered) / 3.6e9 AS covered_hours,
    count(*) AS blocks,
    max(size) AS largest_block
FROM merged
GROUP BY ALL
