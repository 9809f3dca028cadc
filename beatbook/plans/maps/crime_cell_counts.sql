-- uses: curated_crime
SELECT area_name AS area, round(lat::DOUBLE * 10000) / 10000 AS lat,
    round(lon::DOUBLE * 10000) / 10000 AS lon, count(*) AS crimes
FROM curated_crime WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
