WITH results AS (
    SELECT DISTINCT 'crime' AS feed, update_id, received_at, unnest([
        ('date_rptd', date_rptd IS NULL), ('date_occ', date_occ IS NULL),
        ('time_occ', time_occ IS NULL), ('area_name', area_name IS NULL),
        ('crm_cd', crm_cd IS NULL),
        ('crm_cd_desc', crm_cd_desc IS NULL), ('part_1_2', part_1_2 NOT IN (1, 2))
    ]) AS result
    FROM crime_updates
    UNION ALL
    SELECT DISTINCT 'arrest', update_id, received_at, unnest([
        ('arrest_date', arrest_date IS NULL), ('area_name', area_name IS NULL),
        ('descent_code', descent_code IS NULL)
    ])
    FROM arrest_updates
)
SELECT feed, received_at::DATE AS received_on, result[1] AS column_name, count(*) AS checked,
    count(*) FILTER (result[2]) AS violations, violations = 0 AS passed
FROM results GROUP BY 1, 2, 3
