-- uses: raw_crimes
WITH centred AS (
    SELECT dr_no, rpt_dist_no, lat, lon, median(lat) OVER district AS centre_lat,
        median(lon) OVER district AS centre_lon
    FROM raw_crimes
    WHERE rpt_dist_no IS NOT NULL AND lat BETWEEN 30 AND 40 AND lon BETWEEN -120 AND -110
    WINDOW district AS (PARTITION BY rpt_dist_no)
)
SELECT *, 12742 * asin(sqrt(sin(radians(centre_lat - lat) / 2) ^ 2
    + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(centre_lon - lon) / 2) ^ 2
)) AS distance_km
FROM centred WHERE distance_km > 3
