-- Every raw crime with the reason for leaving it out, null if it is kept.
-- uses: read_crimes
WITH screened AS (
    SELECT *, row_number() OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (era)))) AS copy_no, CASE
        WHEN NOT valid THEN 'invalid_person'
        WHEN (date_rptd IS NOT NULL AND reported_on IS NULL)
            OR (date_occ IS NOT NULL AND event_date IS NULL)
            OR (time_occ IS NOT NULL AND since_midnight IS NULL)
            OR NOT regexp_full_match(area, '[0-9]+') OR TRY_CAST(area AS DOUBLE) > 32767
            OR len(list_filter(
                [rpt_dist_no, part_1_2, crm_cd, premis_cd, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4],
                lambda code: code NOT BETWEEN -32768 AND 32767)) > 0
            OR greatest(abs(lat), abs(lon)) >= 3.4028235677973366e38 THEN 'bad_value'
        END AS fault
    FROM read_crimes
), copied AS (
    SELECT * EXCLUDE (fault), coalesce(fault, CASE
        WHEN copy_no > 1 THEN 'copy'
        WHEN dr_no IS NULL THEN 'null_key' END) AS fault
    FROM screened
)
SELECT *, coalesce(fault, CASE
    WHEN count(*) FILTER (fault IS NULL) OVER (PARTITION BY dr_no) > 1 THEN 'key_conflict'
    END) AS reason
FROM copied
