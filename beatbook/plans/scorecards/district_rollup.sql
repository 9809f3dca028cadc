-- uses: valid_events
SELECT CASE grouping(area_name, district) WHEN 0 THEN 'district' WHEN 1 THEN 'area' ELSE 'city' END
        AS grain,
    area_name, district,
    count(*) FILTER (is_crime) AS crimes, count(*) FILTER (cleared) AS cleared,
    count(*) FILTER (NOT is_crime) AS arrests, count(DISTINCT crm_cd_desc) AS crime_types,
    count(DISTINCT charge_group_description) AS charge_types,
    100 * count(*) FILTER (cleared) / nullif(crimes, 0) AS clearance_rate
FROM (SELECT *, coalesce(rpt_dist_no, reporting_district) AS district FROM valid_events)
GROUP BY ROLLUP (area_name, district)
