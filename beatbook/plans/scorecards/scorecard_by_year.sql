-- uses: valid_events
WITH years AS (
    SELECT area_name, year(event_date)::INT AS event_year,
        count(*) FILTER (is_crime) AS total_crimes, count(*) FILTER (cleared) AS cleared_crimes,
        count(*) FILTER (NOT is_crime) AS total_arrests,
        CASE WHEN total_crimes > 1
            THEN (40 * total_arrests + round(60 * cleared_crimes / total_crimes)) / 100 / 1000
        END AS safety_score
    FROM valid_events WHERE area_name IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
)
SELECT *,
    CASE WHEN safety_score IS NOT NULL THEN (
        SELECT 1 + count(*) FROM years o
        WHERE o.event_year = y.event_year AND o.safety_score > y.safety_score
    )::INT END AS score_rank,
    total_crimes - (
        SELECT o.total_crimes FROM years o
        WHERE o.area_name = y.area_name AND o.event_year = y.event_year - 1
    ) AS crime_change
FROM years y
