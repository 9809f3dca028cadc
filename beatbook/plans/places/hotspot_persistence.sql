-- uses: valid_crimes
WITH yearly AS (
    SELECT y, x, year(event_date)::INT AS event_year, count(*) AS n
    FROM valid_crimes WHERE placed AND event_date IS NOT NULL GROUP BY ALL
), hot AS (
    SELECT *, sum(n) OVER (PARTITION BY y, x)::BIGINT AS crimes
    FROM yearly QUALIFY n >= 2 * avg(n) OVER (PARTITION BY event_year)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY y, x, run)::INT AS run_length
    FROM (
        SELECT *, event_year - row_number() OVER (PARTITION BY y, x ORDER BY event_year) AS run
        FROM hot
    )
)
SELECT y, x, count(*)::INT AS hot_years, min(event_year) AS first_hot, max(event_year) AS last_hot,
    max(run_length) AS longest_run, crimes
FROM runs GROUP BY y, x, crimes
