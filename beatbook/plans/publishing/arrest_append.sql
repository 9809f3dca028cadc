-- uses: read_arrests
SELECT year(event_at)::INT AS arrest_year, count(*) AS row_count,
    count(DISTINCT report_id) AS reports, count(booked_at) AS booked,
    min(event_at) AS first_arrest, max(event_at) AS last_arrest
FROM read_arrests GROUP BY ALL
