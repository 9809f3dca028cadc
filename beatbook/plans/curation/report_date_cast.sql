-- uses: read_crimes
SELECT * EXCLUDE (era, reported_on, event_date, since_midnight, event_at, valid)
    REPLACE (reported_on AS date_rptd)
FROM read_crimes
