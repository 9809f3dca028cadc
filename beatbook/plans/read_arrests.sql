-- Raw arrests with their dates and clocks read, null where that fails.
-- uses: raw_arrests calendar clocks
SELECT r.*, d1.on_day AS event_date, d1.on_day + c1.since_midnight AS event_at,
    d2.on_day + c2.since_midnight AS booked_at,
    list_count([arrest_date, arrest_time, booking_date, booking_time])
        = list_count([d1.iso, c1.text, d2.iso, c2.text]) AS times_readable,
    coalesce(age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F'), false) AS valid
FROM raw_arrests r
LEFT JOIN calendar d1 ON d1.iso = arrest_date[:10]
LEFT JOIN clocks c1 ON c1.text = arrest_time
LEFT JOIN calendar d2 ON d2.iso = booking_date[:10]
LEFT JOIN clocks c2 ON c2.text = booking_time
