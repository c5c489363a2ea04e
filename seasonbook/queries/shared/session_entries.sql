-- uses: listed_entries
-- The entries that qualify as a session, with the values derived from them.
SELECT *,
    if(regexp_matches(summary, '\(Heim\)|\(Auswärts\)'), 'SPIEL', 'TRAINING') AS session_kind,
    timezone('Europe/Berlin', start_ts) AS start_local,
    (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS duration_s,
    epoch_us(end_ts) // 1000 AS end_ms,
    row_number() OVER (
        PARTITION BY athlete_id, event_id ORDER BY start_ts, end_ts, summary, end_text
    ) = 1 AS is_earliest,
    row_number() OVER (
        PARTITION BY athlete_id, event_id ORDER BY fetched_at, start_ts, end_ts, summary
    ) = 1 AS is_first_listed
FROM listed_entries
WHERE matches AND timing = 'timed'
