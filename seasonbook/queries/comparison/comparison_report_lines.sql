-- uses: yoy_core_metrics
SELECT athlete_id,
    list_position(['hours', 'activities', 'distance_km', 'elevation_m', 'calories'], metric)::INT
        AS line_no,
    CASE metric
        WHEN 'hours' THEN printf('| **Total Time** | %.1f h | %.1f h |', value_1, value_2)
        WHEN 'activities' THEN printf('| **Activities** | %.0f | %.0f |', value_1, value_2)
        WHEN 'distance_km' THEN printf('| **Distance** | %.0f km | %.0f km |', value_1, value_2)
        WHEN 'elevation_m' THEN printf('| **Elevation** | %.0f m | %.0f m |', value_1, value_2)
        ELSE printf('| **Active Calories** | %,d kcal | %,d kcal |',
            printf('%.0f', value_1)::BIGINT, printf('%.0f', value_2)::BIGINT)
    END || ' ' || delta_label || ' |' AS line_text
FROM yoy_core_metrics
