-- Floats go through their shortest text, as they do in JSON.
-- uses: crime_heat_points arrest_heat_points ratio_surface ratio_hotspots
SELECT 'crime_heat_points' AS layer, count(*) AS features,
    min(lon)::VARCHAR::DOUBLE AS west, min(lat)::VARCHAR::DOUBLE AS south,
    max(lon)::VARCHAR::DOUBLE AS east, max(lat)::VARCHAR::DOUBLE AS north
FROM crime_heat_points
UNION ALL
SELECT 'arrest_heat_points', count(*), min(lon), min(lat), max(lon), max(lat)
FROM arrest_heat_points
UNION ALL
SELECT 'ratio_surface', count(*), min(lon), min(lat), max(lon), max(lat) FROM ratio_surface
UNION ALL
SELECT 'ratio_hotspots', count(*), min(lon), min(lat), max(lon), max(lat) FROM ratio_hotspots
