-- uses: raw_crimes raw_arrests
WITH entries AS (
    SELECT 'offence' AS dictionary, crm_cd AS code, crm_cd_desc AS label FROM raw_crimes
    UNION ALL SELECT 'premises', premis_cd, premis_desc FROM raw_crimes
    UNION ALL SELECT 'weapon', weapon_used_cd, weapon_desc FROM raw_crimes
    UNION ALL SELECT 'district', rpt_dist_no, area_name FROM raw_crimes
    UNION ALL SELECT 'charge_group', charge_group_code, charge_group_description FROM raw_arrests
    UNION ALL SELECT 'booking_desk', booking_location_code, booking_location FROM raw_arrests
    UNION ALL SELECT 'district', reporting_district, area_name FROM raw_arrests
), winners AS (
    SELECT DISTINCT ON (dictionary, code) dictionary, code, label AS main_label
    FROM entries WHERE label IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, label
)
SELECT dictionary, code, main_label, count(*) AS row_count, count(DISTINCT label) AS spellings,
    count(*) FILTER (label <> main_label) AS off_label_rows
FROM entries LEFT JOIN winners USING (dictionary, code)
WHERE code IS NOT NULL GROUP BY 1, 2, 3
