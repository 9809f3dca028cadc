-- uses: read_arrests
SELECT * EXCLUDE (
        arrest_date, arrest_time, booking_date, booking_time, era, event_date, times_readable, valid
    ) RENAME (event_at AS arrest_datetime, booked_at AS booking_datetime)
FROM read_arrests
