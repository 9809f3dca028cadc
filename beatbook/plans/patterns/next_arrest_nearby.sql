-- uses: valid_crimes valid_arrests
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, dr_no, event_at, y, x
    FROM valid_crimes WHERE placed AND event_at IS NOT NULL AND dr_no IS NOT NULL
), around AS (
    SELECT report_id, event_at, near_y, unnest([x - 1, x, x + 1]) AS near_x
    FROM (SELECT *, unnest([y - 1, y, y + 1]) AS near_y FROM valid_arrests WHERE placed)
    WHERE report_id IS NOT NULL
)
SELECT DISTINCT ON (id) dr_no, p.event_at AS datetime_occ, report_id,
    date_diff('minute', p.event_at, a.event_at)::INT AS minutes_later,
    report_id = dr_no AS same_number
FROM points p LEFT JOIN around a ON y = near_y AND x = near_x
    AND a.event_at BETWEEN p.event_at AND p.event_at + INTERVAL 24 HOUR
ORDER BY a.event_at, report_id
