-- uses: clean_log
WITH years AS (
    SELECT athlete_id, log_year,
        sum(if(quarter(start_time) = 1, seconds, 0)) / 3600 AS x,
        sum(if(quarter(start_time) = 2, seconds, 0)) / 3600 AS y,
        sum(if(quarter(start_time) > 2, seconds, 0)) / 3600 AS z
    FROM clean_log
    WHERE year(start_time) = log_year
    GROUP BY athlete_id, log_year
    HAVING min(month(start_time)) < 7
), model AS (
    SELECT
        var_pop(x) * var_pop(y) - covar_pop(x, y) ^ 2 AS determinant,
        determinant > 1e-12 * var_pop(x) * var_pop(y) AS is_unique,
        (covar_pop(x, z) * var_pop(y) - covar_pop(y, z) * covar_pop(x, y)) / determinant AS b,
        (covar_pop(y, z) * var_pop(x) - covar_pop(x, z) * covar_pop(x, y)) / determinant AS c,
        avg(z) - b * avg(x) - c * avg(y) AS a
    FROM years WHERE log_year < 2025
)
SELECT athlete_id, log_year, x AS q1_hours, y AS q2_hours,
    x + y + (SELECT greatest(a + b * x + c * y, 0) FROM model WHERE is_unique) AS forecast_hours,
    x + y + z AS actual_hours
FROM years
WHERE log_year >= 2025
