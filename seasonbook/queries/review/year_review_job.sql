-- uses: landed_years
SELECT athlete_id, log_year, activities, hours, distance_km, elevation_m, calories, rest_days,
    longest_active_streak, longest_hours, farthest_km, most_calories, fastest_kmh
FROM landed_years
