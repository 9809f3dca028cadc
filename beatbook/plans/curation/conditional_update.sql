-- uses: raw_crimes
SELECT * EXCLUDE (era),
    coalesce(lat BETWEEN 30 AND 40 AND lon BETWEEN -120 AND -110, false) AS in_region
FROM raw_crimes
