-- uses: valid_crimes
SELECT offence_code, weapon_used_cd IS NOT NULL AS armed, count(*) AS crimes,
    count(*) FILTER (crm_cd = offence_code) AS as_main, count(*) FILTER (cleared) AS cleared,
    round(10000 * count(*) FILTER (cleared) / count(*)) / 100 AS clearance_rate
FROM (
    SELECT *,
        unnest(list_distinct([crm_cd, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4])) AS offence_code
    FROM valid_crimes
)
GROUP BY 1, 2
