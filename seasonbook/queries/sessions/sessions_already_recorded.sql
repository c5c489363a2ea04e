-- uses: pending_sessions, clean_log
SELECT s.athlete_id, event_id, start_local,
    count(seq) AS overlapping,
    count(seq) FILTER (type_key = 'basketball') AS overlapping_basketball
FROM pending_sessions s
LEFT JOIN (SELECT * FROM clean_log WHERE duration > 0) a
    ON a.athlete_id = s.athlete_id
    AND epoch_us(start_time) < epoch_us(start_local) + epoch_us(end_ts) - epoch_us(start_ts)
    AND epoch_us(start_time) + (duration * 1e6)::BIGINT > epoch_us(start_local)
GROUP BY ALL
