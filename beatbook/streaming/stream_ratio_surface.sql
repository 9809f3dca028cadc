-- uses: valid_events
SELECT area_name AS area, round(lat * 10000)::BIGINT AS lat_cell,
    round(lon * 10000)::BIGINT AS lon_cell, nullif(count(*) FILTER (is_crime), 0) AS crimes,
    nullif(count(*) FILTER (NOT is_crime), 0) AS arrests,
    round(1000 * (coalesce(arrests, 0) + 1) / (coalesce(crimes, 0) + 1)) / 1000 AS arrest_ratio,
    ln(1 + arrest_ratio) AS normalized_ratio
FROM valid_events
WHERE era = 'current' AND area_name IS NOT NULL AND lat BETWEEN -90 AND 90
    AND lon BETWEEN -180 AND 180
GROUP BY 1, 2, 3
