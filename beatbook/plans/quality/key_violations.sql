-- uses: read_crimes read_arrests
SELECT feed, report_no, count(*) AS row_count, count(DISTINCT version) AS versions,
    count(DISTINCT era) = 2 AS in_both_eras, count(*) FILTER (valid) AS valid_rows,
    valid_rows >= 2 OR (report_no IS NULL AND valid_rows >= 1) AS blocks_load
FROM (
    SELECT 'crime', dr_no, era, valid, rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (era))))
    FROM read_crimes
    UNION ALL
    SELECT 'arrest', report_id, era, valid, rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (era))))
    FROM read_arrests
) AS numbered(feed, report_no, era, valid, version)
GROUP BY 1, 2 HAVING count(report_no) <> 1
