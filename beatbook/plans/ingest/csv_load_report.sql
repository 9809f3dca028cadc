-- uses: read_fields accepted_records
SELECT feed, file_name, count(*) FILTER (line_no <> 1) AS records,
    count(*) FILTER (good) AS accepted,
    count(*) FILTER (line_no <> 1 AND NOT shaped) AS bad_shape,
    count(*) FILTER (shaped AND NOT good) AS bad_value,
    min(line_no) FILTER (line_no <> 1 AND NOT good) AS first_bad_line
FROM (
    SELECT *, line_id IN (SELECT line_id FROM read_fields) AS shaped,
        line_id IN (SELECT line_id FROM accepted_records) AS good
    FROM feed_lines WHERE feed IN ('crime', 'arrest')
)
GROUP BY ALL
