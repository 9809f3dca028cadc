WITH earlier AS (SELECT DISTINCT * FROM crime_previous WHERE dr_no IS NOT NULL),
later AS (SELECT DISTINCT * FROM crime_current WHERE dr_no IS NOT NULL),
differing AS (
    SELECT dr_no, CASE WHEN count(DISTINCT [COLUMNS(* EXCLUDE (dr_no))]) > 1
        THEN min(alias(COLUMNS(* EXCLUDE (dr_no)))) END
    FROM ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
    GROUP BY dr_no
), counted AS (
    SELECT dr_no, concat_ws(',', *COLUMNS(* EXCLUDE (dr_no))) AS listed,
        (SELECT count(*) FROM earlier WHERE earlier.dr_no = d.dr_no) AS old_versions,
        (SELECT count(*) FROM later WHERE later.dr_no = d.dr_no) AS new_versions
    FROM differing d
)
SELECT dr_no,
    CASE 0 WHEN old_versions THEN 'added' WHEN new_versions THEN 'removed' ELSE 'changed' END
        AS change_type,
    old_versions, new_versions,
    CASE WHEN old_versions = 1 AND new_versions = 1 THEN listed END AS changed_columns
FROM counted
