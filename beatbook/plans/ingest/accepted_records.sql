-- The records whose filled fields can all be read as their types, with the fields as a list.
-- uses: read_fields
SELECT line_id, feed, list(r ORDER BY place) AS f
FROM read_fields r
GROUP BY line_id, feed
HAVING bool_and(text IS NULL OR CASE
    WHEN place = 1 THEN long IS NOT NULL
    WHEN feed = 'crime' AND place IN (2, 3) OR feed = 'arrest' AND place IN (3, 22)
        THEN on_day IS NOT NULL
    WHEN feed = 'crime' AND place IN (7, 8, 9, 12, 15, 17, 21, 22, 23, 24)
        OR feed = 'arrest' AND place IN (7, 8, 11, 25) THEN whole IS NOT NULL
    WHEN feed = 'crime' AND place IN (27, 28) OR feed = 'arrest' AND place IN (19, 20)
        THEN degrees IS NOT NULL
    WHEN feed = 'arrest' AND place IN (4, 23) THEN since_midnight IS NOT NULL
    ELSE true END)
