-- uses: valid_crimes valid_arrests
WITH kept AS MATERIALIZED (
    SELECT row_number() OVER () AS id, report_id, area_name, charge_group_code, event_date, y, x
    FROM valid_arrests WHERE placed AND event_date IS NOT NULL
), around AS (
    SELECT *, unnest(range(x - 3, x + 4)) AS near_x
    FROM (SELECT *, unnest(range(y - 3, y + 4)) AS near_y FROM kept)
), pairs AS (
    SELECT id, date_diff('day', a.event_date, c.event_date) AS later,
        abs(a.y - c.y) <= 1 AND abs(a.x - c.x) <= 1 AS near
    FROM around a JOIN (FROM valid_crimes WHERE placed) c ON c.y = near_y AND c.x = near_x
        AND abs(date_diff('day', a.event_date, c.event_date)) <= 28
        AND (dr_no = report_id) IS NOT TRUE
)
SELECT area_name, charge_group_code, count(DISTINCT id) AS arrests,
    count(*) FILTER (near AND later < 0) AS near_before,
    count(*) FILTER (near AND later > 0) AS near_after,
    count(*) FILTER (NOT near AND later < 0) AS ring_before,
    count(*) FILTER (NOT near AND later > 0) AS ring_after
FROM kept LEFT JOIN pairs USING (id) GROUP BY ALL
