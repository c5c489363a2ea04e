-- uses: exported_activities
SELECT * EXCLUDE (start_time) FROM exported_activities
