-- uses: valid_crimes
WITH yearly AS (
    SELECT year(event_date)::INT AS event_year, y, x, count(*) AS n
    FROM valid_crimes WHERE placed AND event_date IS NOT NULL GROUP BY ALL
), picked AS (
    SELECT event_year + 1 AS for_year, y, x, n / sum(n) OVER same_year AS share
    FROM yearly WINDOW same_year AS (PARTITION BY event_year)
    QUALIFY n * count(*) OVER same_year >= 2 * sum(n) OVER same_year
)
SELECT coalesce(event_year, for_year) AS event_year, count(share) AS hot_blocks,
    sum(share) AS share_before, sum(n)::BIGINT AS crimes,
    coalesce(sum(n) FILTER (share IS NOT NULL), 0)::BIGINT AS hits, hits / crimes AS hit_rate
FROM yearly
FULL JOIN picked ON for_year = event_year AND picked.y = yearly.y AND picked.x = yearly.x
GROUP BY 1 HAVING hot_blocks > 0 AND crimes > 0
