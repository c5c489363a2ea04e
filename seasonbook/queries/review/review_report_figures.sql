-- uses: annual_totals, season_highlights, fastest_long_ride
SELECT athlete_id, log_year,
    printf('%.1f h', hours) AS time_text,
    printf('%.0f km', t.distance_km) AS distance_text,
    printf('%.0f m', elevation_m) AS elevation_text,
    printf('%,d kcal', printf('%.0f', calories)::BIGINT) AS calories_text,
    longest_text, farthest_text, burn_text,
    printf('%.1f km/h avg over %.1f km on %s',
        speed_kmh, r.distance_km, strftime(activity_date, '%m/%d')) AS fastest_text
FROM annual_totals t
JOIN (
    SELECT athlete_id, log_year,
        max(printf('%.1f h on %s (%s)', record_value, day, sport))
            FILTER (highlight = 'longest') AS longest_text,
        max(printf('%.1f km on %s (%s)', record_value, day, sport))
            FILTER (highlight = 'farthest') AS farthest_text,
        max(printf('%.0f kcal in a single session on %s', record_value, day))
            FILTER (highlight = 'most_calories') AS burn_text
    FROM (SELECT *, strftime(activity_date, '%m/%d') AS day FROM season_highlights)
    GROUP BY ALL
) USING (athlete_id, log_year)
LEFT JOIN fastest_long_ride r USING (athlete_id, log_year)
