-- uses: curated_crime curated_arrest
SELECT c.area_name, count(*) AS pairs, count(*) FILTER (c.area_name = a.area_name) AS same_area,
    count(*) FILTER (rpt_dist_no = reporting_district) AS same_district,
    count(arrest_datetime - datetime_occ) AS timed,
    count(*) FILTER (arrest_datetime < datetime_occ) AS arrest_first,
    count(*) FILTER (epoch(arrest_datetime - datetime_occ) > 365 * 86400) AS over_a_year
FROM curated_crime c JOIN curated_arrest a ON dr_no = report_id GROUP BY 1
