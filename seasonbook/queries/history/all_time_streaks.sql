-- uses: clean_log
SELECT *,
    (first_date - lag(last_date) OVER (PARTITION BY athlete_id ORDER BY first_date) - 1)::INT
        AS rest_days_before,
    row_number() OVER (PARTITION BY athlete_id ORDER BY streak_days DESC, first_date)::INT
        AS streak_rank
FROM (
    SELECT athlete_id,
        min(activity_date) AS first_date,
        max(activity_date) AS last_date,
        count(DISTINCT activity_date)::INT AS streak_days,
        count(*) AS activities
    FROM (
        SELECT *, activity_date - dense_rank() OVER (
            PARTITION BY athlete_id ORDER BY activity_date)::INT AS run
        FROM clean_log
    )
    GROUP BY athlete_id, run
)
