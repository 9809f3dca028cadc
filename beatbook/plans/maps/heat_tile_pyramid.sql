-- uses: valid_events
SELECT zoom::INT AS zoom, floor(2 ^ zoom * (lon + 180) / 360)::INT AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
    count(*) FILTER (is_crime) AS crimes, count(*) FILTER (NOT is_crime) AS arrests
FROM (SELECT is_crime, lat, lon, unnest(range(11, 18)) AS zoom FROM valid_events)
WHERE lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180
GROUP BY ALL
