-- Rows without an area name are grouped by their side as well, so that they never meet.
-- uses: curated_crime curated_arrest
SELECT area_name AS neighborhood,
    nullif(count(dr_no), 0) AS total_crimes,
    CASE WHEN total_crimes > 0 THEN count(*) FILTER (was_arrested) END AS cleared_crimes,
    CASE WHEN total_crimes > 0 THEN count(DISTINCT crm_cd_desc) END AS unique_crime_types,
    avg(vict_age) AS avg_victim_age,
    nullif(count(report_id), 0) AS total_arrests,
    CASE WHEN total_arrests > 0 THEN count(DISTINCT charge_group_description) END
        AS unique_charge_types,
    avg(age) AS avg_arrestee_age
FROM (FROM curated_crime UNION ALL BY NAME FROM curated_arrest)
GROUP BY area_name, area_name IS NULL AND dr_no IS NULL
