-- What every audit rule counts, over the archive alone and over both eras.
-- uses: raw_crimes raw_arrests
WITH scopes AS (
    FROM (VALUES ('archive', 'archive'), ('both', 'archive'), ('both', 'current')) AS s(scope, era)
), counted AS (
    SELECT 'crime' AS feed, scope, unnest([
        ('duplicates', 'dr_no', 'error', count(dr_no) - count(DISTINCT dr_no)),
        ('zero', 'vict_age', 'info', count(*) FILTER (vict_age = 0)),
        ('out_of_range', 'vict_age', 'info', count(*) FILTER (vict_age NOT BETWEEN 0 AND 120)),
        ('out_of_range', 'crm_cd_1', 'info', count(*) FILTER (crm_cd_1 NOT BETWEEN 100 AND 9999)),
        ('out_of_range', 'crm_cd_2', 'info', count(*) FILTER (crm_cd_2 NOT BETWEEN 100 AND 9999)),
        ('out_of_range', 'crm_cd_3', 'info', count(*) FILTER (crm_cd_3 NOT BETWEEN 100 AND 9999)),
        ('out_of_range', 'crm_cd_4', 'info', count(*) FILTER (crm_cd_4 NOT BETWEEN 100 AND 9999)),
        ('not_accepted', 'part_1_2', 'error', count(*) FILTER (part_1_2 NOT IN (1, 2))),
        ('populated', 'weapon_used_cd', 'info', count(weapon_used_cd)),
        ('distinct_values', 'vict_sex', 'info', count(DISTINCT [vict_sex]) FILTER (r.era NOTNULL)),
        ('nulls', 'date_rptd', 'error', count(r.era) - count(date_rptd)),
        ('nulls', 'date_occ', 'error', count(r.era) - count(date_occ)),
        ('nulls', 'time_occ', 'error', count(r.era) - count(time_occ)),
        ('nulls', 'area_name', 'error', count(r.era) - count(area_name)),
        ('nulls', 'crm_cd', 'error', count(r.era) - count(crm_cd)),
        ('nulls', 'crm_cd_desc', 'error', count(r.era) - count(crm_cd_desc)),
        ('nulls', 'vict_descent', 'info', count(r.era) - count(vict_descent)),
        ('nulls', 'premis_desc', 'info', count(r.era) - count(premis_desc)),
        ('nulls', 'status', 'info', count(r.era) - count(status)),
        ('nulls', 'address', 'info', count(r.era) - count(address)),
        ('nulls', 'lat', 'info', count(r.era) - count(lat)),
        ('nulls', 'lon', 'info', count(r.era) - count(lon))
    ]) AS result
    FROM scopes LEFT JOIN raw_crimes r USING (era) GROUP BY scope
    UNION ALL
    SELECT 'arrest', scope, unnest([
        ('duplicates', 'report_id', 'error', count(report_id) - count(DISTINCT report_id)),
        ('zero', 'age', 'info', count(*) FILTER (age = 0)),
        ('out_of_range', 'age', 'info', count(*) FILTER (age NOT BETWEEN 0 AND 120)),
        ('outside_box', 'lat', 'info', count(r.era) - count(*) FILTER (lat BETWEEN 30 AND 40)),
        ('outside_box', 'lon', 'info', count(r.era) - count(*) FILTER (lon BETWEEN -120 AND -110)),
        ('distinct_values', 'sex_code', 'info', count(DISTINCT [sex_code]) FILTER (r.era NOTNULL)),
        ('distinct_values', 'arrest_type_code', 'info',
            count(DISTINCT [arrest_type_code]) FILTER (r.era NOTNULL)),
        ('nulls', 'arrest_date', 'error', count(r.era) - count(arrest_date)),
        ('nulls', 'area_name', 'error', count(r.era) - count(area_name)),
        ('nulls', 'descent_code', 'error', count(r.era) - count(descent_code)),
        ('nulls', 'arrest_time', 'info', count(r.era) - count(arrest_time)),
        ('nulls', 'area_id', 'info', count(r.era) - count(area_id)),
        ('nulls', 'charge', 'info', count(r.era) - count(charge)),
        ('nulls', 'disposition_description', 'info', count(r.era) - count(disposition_description)),
        ('nulls', 'address', 'info', count(r.era) - count(address)),
        ('nulls', 'location_point', 'info', count(r.era) - count(location_point))
    ])
    FROM scopes LEFT JOIN raw_arrests r USING (era) GROUP BY scope
)
SELECT scope, feed, result[1] AS rule_name, result[2] AS column_name, result[3] AS severity,
    result[4] AS observed, NOT (severity = 'error' AND observed > 0) AS passed
FROM counted
