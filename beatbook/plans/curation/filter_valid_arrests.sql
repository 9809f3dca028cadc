-- uses: read_arrests
SELECT * EXCLUDE (era, event_date, event_at, booked_at, times_readable, valid)
FROM read_arrests WHERE valid
