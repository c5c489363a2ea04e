-- uses: all_sessions, read_daily_weights
SELECT s.athlete_id, event_id,
    own_zone AS time_zone,
    timezone(own_zone, start_ts) AS start_local,
    coalesce(w.weight_kg, personal_kg, 100) AS weight_kg,
    CASE WHEN w.weight_kg IS NOT NULL THEN 'measured'
        WHEN personal_kg IS NOT NULL THEN 'personal' ELSE 'default' END AS weight_source
FROM (
    SELECT athlete_id, event_id, start_ts,
        coalesce(z.name, 'Europe/Berlin') AS own_zone,
        if(isnan(fallback_kg), NULL, fallback_kg) AS personal_kg
    FROM all_sessions
    LEFT JOIN athlete_settings USING (athlete_id)
    LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) z ON z.name = time_zone
) s
LEFT JOIN read_daily_weights w
    ON w.athlete_id = s.athlete_id AND weigh_date = timezone(own_zone, start_ts)::DATE
