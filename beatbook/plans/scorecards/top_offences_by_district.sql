-- uses: valid_crimes
SELECT rpt_dist_no,
    row_number() OVER (PARTITION BY rpt_dist_no ORDER BY crimes DESC, crm_cd)::INT AS place,
    crm_cd, crimes, crimes / sum(crimes) OVER (PARTITION BY rpt_dist_no) AS district_share,
    district_share / (sum(crimes) OVER (PARTITION BY crm_cd) / sum(crimes) OVER ())
        AS location_quotient
FROM (
    SELECT rpt_dist_no, crm_cd, count(*) AS crimes FROM valid_crimes
    WHERE rpt_dist_no IS NOT NULL AND crm_cd IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 5
