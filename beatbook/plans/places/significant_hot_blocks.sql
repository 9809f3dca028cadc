-- uses: valid_crimes
WITH blocks AS (
    SELECT y, x, count(*) AS crimes, ln(1 + count(*)) AS v
    FROM valid_crimes WHERE placed GROUP BY 1, 2
), sums AS (
    SELECT b.*, count(*)::INT AS w, sum(o.v) AS t
    FROM (SELECT *, unnest([y - 1, y, y + 1]) AS near_y FROM blocks) o
    JOIN blocks b ON b.y = near_y AND abs(b.x - o.x) <= 1 GROUP BY ALL
), city AS (
    SELECT *, count(*) OVER () AS n, avg(v) OVER () AS m, stddev_pop(v) OVER () AS s,
        count(DISTINCT crimes) OVER () > 1 AS varied
    FROM sums
)
SELECT y, x, crimes, w AS neighbours,
    CASE WHEN varied AND w < n THEN (t - w * m) / (s * sqrt(w * (n - w) / (n - 1))) END AS z_score,
    CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'none' END AS verdict
FROM city
