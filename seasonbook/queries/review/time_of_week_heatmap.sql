-- uses: clean_log
WITH pieces AS (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS clock_hour
    FROM (
        SELECT *, start_time + to_microseconds((duration * 1e6)::BIGINT) AS end_time
        FROM clean_log WHERE duration > 0
    )
), cells AS (
    SELECT athlete_id, log_year, (isodow(clock_hour) - 1) * 24 + hour(clock_hour) AS cell,
        sum(epoch_us(least(end_time, clock_hour + INTERVAL 1 HOUR))
            - epoch_us(greatest(start_time, clock_hour))) / 3.6e9 AS hours
    FROM pieces GROUP BY ALL
)
SELECT athlete_id, log_year,
    (cell // 24)::INT AS weekday_no,
    (cell % 24)::INT AS hour_of_day,
    ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][cell // 24 + 1] AS weekday_name,
    coalesce(hours, 0) AS hours
FROM (
    SELECT *, unnest(range(168)) AS cell
    FROM (SELECT DISTINCT athlete_id, log_year FROM clean_log WHERE duration > 0)
) LEFT JOIN cells USING (athlete_id, log_year, cell)
