-- uses: read_crimes read_arrests
SELECT source_table, offence_code, count(*) AS input_rows, count(*) FILTER (valid) AS kept,
    input_rows - kept AS rejected, input_rows - count(*) FILTER (age BETWEEN 0 AND 120) AS bad_age,
    input_rows - count(*) FILTER (sex IN ('M', 'F')) AS bad_sex
FROM (
    SELECT 'crime_' || era, crm_cd, vict_age, vict_sex, valid FROM read_crimes
    UNION ALL SELECT 'arrest_' || era, charge_group_code, age, sex_code, valid FROM read_arrests
) AS people(source_table, offence_code, age, sex, valid)
GROUP BY 1, 2
