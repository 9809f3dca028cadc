-- uses: valid_crimes
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, dr_no, crm_cd, event_at, y, x
    FROM valid_crimes WHERE placed AND event_at IS NOT NULL
), around AS (
    SELECT *, unnest([x - 1, x, x + 1]) AS near_x
    FROM (SELECT *, unnest([y - 1, y, y + 1]) AS near_y FROM points)
)
SELECT a.dr_no, a.event_at AS datetime_occ, count(p.id) AS prior_nearby,
    count(*) FILTER (p.crm_cd = a.crm_cd) AS prior_same_offence
FROM around a LEFT JOIN points p ON p.y = near_y AND p.x = near_x
    AND p.event_at < a.event_at AND p.event_at >= a.event_at - INTERVAL 14 DAY
GROUP BY a.id, a.dr_no, a.event_at
