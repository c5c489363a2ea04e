-- uses: year_days
SELECT athlete_id, log_year, calendar_date, activities, is_active,
    row_number() OVER (same_run ORDER BY calendar_date)::INT AS run_day,
    (count(*) OVER same_run)::INT AS run_length
FROM (
    SELECT *, activities > 0 AS is_active,
        dayofyear(calendar_date) - row_number() OVER (
            PARTITION BY athlete_id, log_year, activities > 0 ORDER BY calendar_date) AS run
    FROM year_days
)
WINDOW same_run AS (PARTITION BY athlete_id, log_year, is_active, run)
