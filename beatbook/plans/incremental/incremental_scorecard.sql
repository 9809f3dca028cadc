-- A full recomputation. Rows without an area name are grouped by their side as well.
-- uses: valid_events
SELECT area_name AS neighborhood,
    nullif(count(*) FILTER (is_crime), 0) AS total_crimes,
    nullif(count(*) FILTER (NOT is_crime), 0) AS total_arrests,
    round(10000 * count(*) FILTER (cleared) / total_crimes) / 100 AS clearance_rate,
    CASE WHEN total_crimes > 1 THEN
        (40 * coalesce(total_arrests, 0) + round(60 * count(*) FILTER (cleared) / total_crimes))
        / 100 / 1000
    END AS safety_score,
    CASE WHEN total_crimes > 0 THEN count(DISTINCT crm_cd_desc) END AS unique_crime_types,
    CASE WHEN total_arrests > 0 THEN count(DISTINCT charge_group_description) END
        AS unique_charge_types,
    avg(vict_age) AS avg_victim_age, avg(age) AS avg_arrestee_age
FROM valid_events GROUP BY area_name, area_name IS NULL AND is_crime
