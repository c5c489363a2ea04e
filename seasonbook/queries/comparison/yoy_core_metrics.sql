-- uses: yoy_all_years
SELECT * EXCLUDE (log_year),
    coalesce(if(delta_pct > 0, '+', '') || printf('%.1f%%', delta_pct), '+∞%') AS delta_label
FROM yoy_all_years
WHERE log_year = 2025
