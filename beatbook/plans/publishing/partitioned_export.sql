-- uses: curated_crime curated_arrest
SELECT dataset, year(event_at)::INT AS event_year, count(*) AS row_count, min(number) AS min_key,
    max(number) AS max_key, min(event_at) AS first_event, max(event_at) AS last_event
FROM (
    SELECT 'crime' AS dataset, dr_no AS number, datetime_occ AS event_at FROM curated_crime
    UNION ALL SELECT 'arrest', report_id, arrest_datetime FROM curated_arrest
)
GROUP BY ALL
