-- uses: valid_crimes
WITH cells AS (
    SELECT area_name, count(*) AS n FROM valid_crimes WHERE placed
    GROUP BY area_name, round(lat * 10000), round(lon * 10000)
), ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(n) OVER busiest AS held,
        sum(n) OVER (PARTITION BY area_name)::BIGINT AS crimes,
        (SELECT sum(abs(c.n - o.n)) FROM cells o WHERE o.area_name IS NOT DISTINCT FROM c.area_name)
            AS differences
    FROM cells c WINDOW busiest AS (PARTITION BY area_name ORDER BY n DESC ROWS UNBOUNDED PRECEDING)
)
SELECT area_name, crimes, count(*) AS cells,
    min(place) FILTER (4 * held >= crimes) AS cells_for_quarter,
    min(place) FILTER (2 * held >= crimes) AS cells_for_half,
    sum(differences) / (2 * count(*) * crimes) AS gini
FROM ranked GROUP BY 1, 2
