-- uses: checked_exports
-- The elements of all valid exports; a field of another JSON type is null.
SELECT *,
    CASE WHEN regexp_full_match(
            start_time_local, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND start_time_local >= '0001'
        THEN TRY_CAST(start_time_local AS TIMESTAMP) END AS start_time
FROM (
    SELECT
        export_id, element_no::INT AS element_no, athlete_id, log_year,
        CASE WHEN json_type(e, '$.activityId') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(e ->> '$.activityId' AS BIGINT) END AS activity_id,
        CASE WHEN json_type(e, '$.activityName') = 'VARCHAR'
            THEN e ->> '$.activityName' END AS activity_name,
        CASE WHEN json_type(e, '$.activityType.typeKey') = 'VARCHAR'
            THEN e ->> '$.activityType.typeKey' END AS type_key,
        CASE WHEN json_type(e, '$.startTimeLocal') = 'VARCHAR'
            THEN e ->> '$.startTimeLocal' END AS start_time_local,
        TRY_CAST((e -> '$.duration')::VARCHAR AS DOUBLE) AS duration,
        TRY_CAST((e -> '$.distance')::VARCHAR AS DOUBLE) AS distance,
        TRY_CAST((e -> '$.calories')::VARCHAR AS DOUBLE) AS calories,
        TRY_CAST((e -> '$.elevationGain')::VARCHAR AS DOUBLE) AS elevation_gain,
        TRY_CAST((e -> '$.averageSpeed')::VARCHAR AS DOUBLE) AS average_speed
    FROM (
        SELECT export_id, athlete_id, log_year,
            unnest(elements) AS e, unnest(range(len(elements))) AS element_no
        FROM checked_exports
    )
)
