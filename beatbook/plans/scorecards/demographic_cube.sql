-- uses: valid_events
SELECT grouping(area_name, age_band, sex, descent)::INT AS rolled_up,
    area_name, age_band, sex, descent,
    count(*) FILTER (is_crime) AS victims, count(*) FILTER (NOT is_crime) AS arrestees
FROM (
    SELECT is_crime, area_name, coalesce(vict_age, age) AS aged,
        CASE WHEN aged >= 65 THEN '65+' WHEN aged >= 45 THEN '45-64' WHEN aged >= 30 THEN '30-44'
            WHEN aged >= 18 THEN '18-29' WHEN aged >= 1 THEN '1-17' ELSE 'unknown' END AS age_band,
        coalesce(vict_sex, sex_code) AS sex, coalesce(vict_descent, descent_code) AS descent
    FROM valid_events
)
GROUP BY CUBE (area_name, age_band, sex, descent) HAVING count(*) > 0
