-- uses: area_name_variants curated_crime curated_arrest
WITH totals AS (
    SELECT coalesce(usual_name, area_name) AS neighborhood,
        nullif(count(dr_no), 0) AS crimes, nullif(count(report_id), 0) AS arrests,
        count(*) FILTER (was_arrested) AS cleared,
        count(DISTINCT crm_cd_desc) AS offences,
        count(DISTINCT charge_group_description) AS charges,
        avg(vict_age) AS avg_victim_age, avg(age) AS avg_arrestee_age
    FROM (FROM curated_crime UNION ALL BY NAME FROM curated_arrest)
    LEFT JOIN (SELECT DISTINCT area_code, usual_name FROM area_name_variants)
        ON area_code = coalesce(area, area_id)
    GROUP BY 1, coalesce(usual_name, area_name) IS NULL AND dr_no IS NULL
)
SELECT neighborhood, crimes AS total_crimes, arrests AS total_arrests,
    round(10000 * cleared / crimes) / 100 AS clearance_rate,
    CASE WHEN crimes > 1
        THEN (40 * coalesce(arrests, 0) + round(60 * cleared / crimes)) / 100 / 1000
    END AS safety_score,
    CASE WHEN crimes > 0 THEN offences END AS unique_crime_types,
    CASE WHEN arrests > 0 THEN charges END AS unique_charge_types,
    avg_victim_age, avg_arrestee_age
FROM totals
