SELECT athlete_id, weigh_date, response_id,
    if(reading > 300, reading / 1000, reading) AS weight_kg,
    reading > 300 AS from_grams
FROM (
    SELECT *, TRY_CAST(total_average.weight AS DOUBLE) AS reading
    FROM weight_days
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, weigh_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
WHERE regexp_full_match(total_average.weight, '[+-]?\d+(\.\d+)?')
