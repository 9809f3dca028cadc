-- uses: arrest_timestamps
SELECT * EXCLUDE (arrest_datetime, booking_datetime) FROM arrest_timestamps
