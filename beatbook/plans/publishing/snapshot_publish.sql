-- uses: valid_events
WITH numbered AS (
    SELECT if(is_crime, 'crime', 'arrest') AS table_name, coalesce(dr_no, report_id) AS number,
        unnest(if(era = 'archive', [1, 2, 3], [2, 3])) AS run_no
    FROM valid_events
), judged AS (
    SELECT *, count(number) OVER (PARTITION BY run_no, table_name, number) <> 1 AS bad FROM numbered
), offers AS (
    SELECT run_no, table_name, count(bad) FILTER (run_no = 2 OR NOT bad) AS offered_rows,
        count(*) FILTER (run_no = 2 AND bad) AS bad_key_rows
    FROM (SELECT *, unnest(['crime', 'arrest']) AS table_name FROM unnest([1, 2, 3]) AS r(run_no))
    LEFT JOIN judged USING (run_no, table_name)
    GROUP BY run_no, table_name
), verdicts AS (
    SELECT *, max(bad_key_rows) OVER (PARTITION BY run_no) = 0 AS published FROM offers
)
SELECT *, max(run_no) FILTER (published) OVER so_far AS visible_run,
    arg_max(offered_rows, run_no) FILTER (published) OVER so_far AS visible_rows
FROM verdicts WINDOW so_far AS (PARTITION BY table_name ORDER BY run_no)
