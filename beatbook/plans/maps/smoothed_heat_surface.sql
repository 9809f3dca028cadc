-- uses: valid_events
WITH by_row AS (
    SELECT is_crime, y, x, unnest(range(-4, 5)) AS dy FROM valid_events WHERE placed
), by_block AS (
    SELECT *, unnest(range(-4, 5)) AS dx FROM by_row
), weighted AS (
    SELECT *, (1 - (dy * dy + dx * dx) / 16) ^ 2 AS weight
    FROM by_block WHERE dy * dy + dx * dx < 16
)
SELECT (y + dy)::INT AS y, (x + dx)::INT AS x, sum(weight * is_crime::INT) AS crime_heat,
    sum(weight * (NOT is_crime)::INT) AS arrest_heat,
    (arrest_heat + 1) / (crime_heat + 1) AS heat_ratio
FROM weighted GROUP BY 1, 2
