-- uses: valid_crimes
WITH sightings AS (
    SELECT dr_no, event_at, round(lat * 10000)::BIGINT AS lat_cell,
        round(lon * 10000)::BIGINT AS lon_cell,
        event_at > lag(event_at) OVER (PARTITION BY lat_cell, lon_cell ORDER BY event_at)
            + INTERVAL 72 HOUR AS after_pause
    FROM valid_crimes
    WHERE era = 'current' AND placed AND dr_no IS NOT NULL AND event_at IS NOT NULL
)
SELECT lat_cell, lon_cell, min(event_at) AS first_at, max(event_at) AS last_at,
    count(DISTINCT dr_no) AS reports
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY lat_cell, lon_cell ORDER BY event_at)
        AS burst
    FROM sightings
)
GROUP BY lat_cell, lon_cell, burst HAVING reports > 1
