-- uses: top_ratio_cells bottom_ratio_cells
SELECT 'high' AS kind, place, area, lat, lon, arrest_ratio,
    printf('High Arrest Rate: %.0f%%', arrest_ratio * 100) AS marker
FROM top_ratio_cells
UNION ALL
SELECT 'low', place, area, lat, lon, arrest_ratio,
    printf('Low Arrest Rate: %.0f%%', arrest_ratio * 100)
FROM bottom_ratio_cells
