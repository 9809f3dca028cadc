-- uses: read_crimes
SELECT * EXCLUDE (era, reported_on, event_date, since_midnight, event_at, valid)
FROM read_crimes WHERE valid
