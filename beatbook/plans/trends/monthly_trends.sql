-- uses: valid_events
WITH dated AS (
    SELECT area_name, is_crime, date_trunc('month', event_date)::DATE AS month_start
    FROM valid_events WHERE area_name IS NOT NULL AND event_date IS NOT NULL
), grid AS (
    SELECT area_name, unnest(
        (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated)
    )::DATE AS month_start
    FROM (SELECT DISTINCT area_name FROM dated)
), counts AS (
    SELECT area_name, month_start, count(*) FILTER (is_crime) AS crimes,
        count(*) FILTER (NOT is_crime) AS arrests
    FROM grid LEFT JOIN dated USING (area_name, month_start) GROUP BY 1, 2
)
SELECT *, CASE WHEN count(*) OVER twelve = 12 THEN avg(crimes) OVER twelve END AS trailing_mean,
    (crimes - lag(crimes, 12) OVER twelve) / nullif(lag(crimes, 12) OVER twelve, 0) AS yearly_change
FROM counts WINDOW twelve AS (PARTITION BY area_name ORDER BY month_start ROWS 11 PRECEDING)
