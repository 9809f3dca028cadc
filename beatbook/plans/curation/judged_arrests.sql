-- Every raw arrest with the reason for leaving it out, null if it is kept.
-- uses: read_arrests
WITH screened AS (
    SELECT *, row_number() OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (era)))) AS copy_no, CASE
        WHEN NOT valid THEN 'invalid_person'
        WHEN NOT times_readable
            OR NOT regexp_full_match(area_id, '[0-9]+') OR TRY_CAST(area_id AS DOUBLE) > 32767
            OR reporting_district NOT BETWEEN -32768 AND 32767
            OR charge_group_code NOT BETWEEN -32768 AND 32767
            OR NOT isfinite(lat) OR NOT isfinite(lon) THEN 'bad_value'
        END AS fault
    FROM read_arrests
), copied AS (
    SELECT * EXCLUDE (fault), coalesce(fault, CASE
        WHEN copy_no > 1 THEN 'copy'
        WHEN report_id IS NULL THEN 'null_key' END) AS fault
    FROM screened
)
SELECT *, coalesce(fault, CASE
    WHEN count(*) FILTER (fault IS NULL) OVER (PARTITION BY report_id) > 1 THEN 'key_conflict'
    END) AS reason
FROM copied
