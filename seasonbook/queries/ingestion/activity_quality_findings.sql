-- uses: parsed_log
SELECT seq, finding, athlete_id, log_year, finding = 'unreadable_start' AS rejected
FROM (
    SELECT seq, athlete_id, log_year, unnest([
        if(start_time IS NULL, 'unreadable_start', NULL),
        if(year(start_time) <> log_year, 'outside_year', NULL),
        if(duration IS NULL, 'missing_duration', NULL),
        if(duration < 0, 'negative_duration', NULL),
        if(calories IS NULL, 'missing_calories', NULL),
        if(coalesce(type_key, '') = '', 'missing_type', NULL),
        if(seq > min(seq) OVER (PARTITION BY athlete_id, activity_id), 'repeated_id', NULL)
    ]) AS finding
    FROM parsed_log
)
WHERE finding IS NOT NULL
