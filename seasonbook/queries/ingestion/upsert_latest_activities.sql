-- uses: parsed_log
SELECT athlete_id, activity_id, seq, log_year, start_time_local, duration, calories
FROM parsed_log
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, activity_id ORDER BY received_at DESC, seq DESC) = 1
