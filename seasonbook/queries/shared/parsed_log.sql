-- Every logged row, with NaN as null and its start parsed where it is readable.
SELECT
    seq, athlete_id, log_year, activity_id, received_at, start_time_local,
    activity_type.type_key AS type_key,
    CASE WHEN regexp_full_match(
            start_time_local, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND start_time_local >= '0001'
        THEN TRY_CAST(start_time_local AS TIMESTAMP) END AS start_time,
    if(isnan(duration), NULL, duration) AS duration,
    if(isnan(distance), NULL, distance) AS distance,
    if(isnan(calories), NULL, calories) AS calories,
    if(isnan(elevation_gain), NULL, elevation_gain) AS elevation_gain,
    if(isnan(average_speed), NULL, average_speed) AS average_speed
FROM activity_log
