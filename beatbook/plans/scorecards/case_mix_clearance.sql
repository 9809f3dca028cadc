-- uses: valid_crimes
WITH chances AS (
    SELECT area_name, cleared AS solved,
        avg(cleared::INT) OVER (PARTITION BY crm_cd, weapon_used_cd IS NULL) AS chance
    FROM valid_crimes
)
SELECT area_name, count(*) AS crimes, count(*) FILTER (solved) AS cleared, fsum(chance) AS expected,
    cleared / nullif(expected, 0) AS clearance_ratio,
    (cleared - expected) / nullif(sqrt(fsum(chance * (1 - chance))), 0) AS z_score
FROM chances GROUP BY area_name
