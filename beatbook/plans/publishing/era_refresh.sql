-- uses: raw_crimes
SELECT era, area_name, status, count(*) AS row_count, count(DISTINCT dr_no) AS reports
FROM raw_crimes GROUP BY ALL
