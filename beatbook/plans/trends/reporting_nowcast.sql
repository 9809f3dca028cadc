-- uses: valid_crimes
WITH timely AS (
    SELECT area_name, event_date, date_trunc('month', reported_on)::DATE AS reported_in,
        date_diff('month', event_date, reported_on) AS lag,
        count(*) OVER (PARTITION BY reported_in) AS that_month
    FROM valid_crimes WHERE lag BETWEEN 0 AND 24
), present AS (
    SELECT max(reported_in) AS as_of FROM timely
    WHERE 10 * that_month >= (SELECT median(that_month) FROM timely)
), aged AS (
    SELECT area_name, lag, as_of, date_diff('month', event_date, as_of) AS age
    FROM timely JOIN present ON reported_in <= as_of
), growth AS (
    SELECT step, count(*) / nullif(count(*) FILTER (lag < step), 0) AS factor
    FROM aged JOIN range(1, 25) AS steps(step) ON step BETWEEN lag AND age GROUP BY step
), shares AS (
    SELECT back, 1 / coalesce(product(factor), 1) AS completeness
    FROM range(12) AS months(back) LEFT JOIN growth ON step > back GROUP BY back
), recent AS (
    SELECT area_name, (as_of - to_months(back::INT))::DATE AS month_start,
        count(*) FILTER (age = back) AS reported, completeness
    FROM aged JOIN shares ON age < 12 GROUP BY ALL
)
SELECT *,
    reported + (1 - completeness) * sum(reported) OVER in_area / sum(completeness) OVER in_area
        AS expected
FROM recent WINDOW in_area AS (PARTITION BY area_name)
