-- uses: checked_exports
SELECT export_id, athlete_id, log_year FROM checked_exports
WHERE elements IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id, log_year ORDER BY fetched_at, export_id) = 1
