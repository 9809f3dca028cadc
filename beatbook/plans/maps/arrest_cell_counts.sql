-- uses: curated_arrest
SELECT area_name AS area, round(lat * 10000) / 10000 AS lat, round(lon * 10000) / 10000 AS lon,
    count(*) AS arrests
FROM curated_arrest WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
