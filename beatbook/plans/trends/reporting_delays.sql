-- uses: valid_crimes
WITH delays AS (
    SELECT crm_cd, CASE WHEN reported_on >= event_date THEN (reported_on - event_date)::INT END AS d
    FROM valid_crimes WHERE reported_on IS NOT NULL AND event_date IS NOT NULL
)
SELECT crm_cd, count(d) AS reports, count(*) - count(d) AS negative_delays,
    count(*) FILTER (d > 30) AS over_30_days, avg(d) AS mean_days,
    list(d ORDER BY d NULLS LAST)[(50 * reports + 99) // 100] AS p50_days,
    list(d ORDER BY d NULLS LAST)[(90 * reports + 99) // 100] AS p90_days,
    list(d ORDER BY d NULLS LAST)[(99 * reports + 99) // 100] AS p99_days
FROM delays GROUP BY crm_cd
