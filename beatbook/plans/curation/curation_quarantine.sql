-- uses: judged_crimes judged_arrests
SELECT 'crime' AS feed, dr_no AS report_no, area_name, reason
FROM judged_crimes WHERE reason IS NOT NULL
UNION ALL
SELECT 'arrest', report_id, area_name, reason FROM judged_arrests WHERE reason IS NOT NULL
