-- uses: raw_values
SELECT feed, column_name, value AS code_value, count(*) FILTER (era = 'archive') AS archive_rows,
    count(*) FILTER (era = 'current') AS current_rows
FROM raw_values
WHERE column_name IN (
    'vict_sex', 'vict_descent', 'status',
    'sex_code', 'descent_code', 'arrest_type_code', 'report_type'
)
GROUP BY 1, 2, 3
