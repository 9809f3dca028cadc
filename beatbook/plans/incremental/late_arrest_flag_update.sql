-- uses: valid_crimes
WITH winners AS (
    SELECT DISTINCT ON (report_id) report_id, update_id, received_at,
        coalesce(age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F'), false) AS was_arrested
    FROM arrest_updates ORDER BY received_at DESC, update_id DESC
)
SELECT DISTINCT dr_no, was_arrested, update_id, received_at
FROM valid_crimes JOIN winners ON dr_no = report_id WHERE was_arrested <> cleared
