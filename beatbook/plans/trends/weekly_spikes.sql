-- uses: valid_crimes
WITH weekly AS (
    SELECT rpt_dist_no, date_trunc('week', event_date)::DATE AS week_start, count(*) AS crimes
    FROM valid_crimes WHERE rpt_dist_no IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(sum(b.crimes), 0) AS total,
        52 * coalesce(sum(b.crimes * b.crimes), 0) - total * total AS spread
    FROM weekly w LEFT JOIN weekly b
        ON b.rpt_dist_no = w.rpt_dist_no AND w.week_start - b.week_start BETWEEN 7 AND 364
    WHERE w.crimes >= 3 AND w.week_start >= (SELECT min(week_start) + 364 FROM weekly)
    GROUP BY 1, 2, 3
)
SELECT rpt_dist_no, week_start, crimes,
    total / 52 AS baseline_mean, sqrt(spread) / 52 AS baseline_sd
FROM compared WHERE (52 * crimes - total) * abs(52 * crimes - total) > 9 * spread
