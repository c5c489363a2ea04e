-- uses: clean_log
-- The activities of 2024 and 2025 of the athletes who have some in both.
SELECT * FROM clean_log
WHERE log_year IN (2024, 2025)
QUALIFY count(DISTINCT log_year) OVER (PARTITION BY athlete_id) = 2
