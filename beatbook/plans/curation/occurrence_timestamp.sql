-- uses: read_crimes
SELECT * EXCLUDE (date_occ, time_occ, era, reported_on, event_date, since_midnight, valid)
    RENAME (event_at AS datetime_occ)
FROM read_crimes
