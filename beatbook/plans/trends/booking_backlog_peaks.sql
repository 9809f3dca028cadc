-- uses: curated_arrest
WITH waits AS (
    FROM curated_arrest
    WHERE booking_location_code IS NOT NULL AND booking_datetime > arrest_datetime
), queues AS (
    SELECT a.report_id, a.booking_location_code, a.arrest_datetime, count(*) AS waiting
    FROM waits a JOIN waits o ON a.booking_location_code = o.booking_location_code
        AND o.arrest_datetime <= a.arrest_datetime AND a.arrest_datetime < o.booking_datetime
    GROUP BY ALL
)
SELECT booking_location_code, year(arrest_datetime)::INT AS arrest_year, count(*) AS arrests,
    max(waiting) AS peak_waiting,
    first(arrest_datetime ORDER BY waiting DESC, arrest_datetime) AS peak_at
FROM queues GROUP BY 1, 2
