-- uses: curated_crime curated_arrest
SELECT *, pairs / sum(pairs) OVER (PARTITION BY crm_cd) AS offence_share,
    offence_share / (sum(pairs) OVER (PARTITION BY charge_group_code) / sum(pairs) OVER ()) AS lift
FROM (
    SELECT crm_cd::INT AS crm_cd, charge_group_code::INT AS charge_group_code, count(*) AS pairs
    FROM curated_crime JOIN curated_arrest ON dr_no = report_id GROUP BY ALL
)
