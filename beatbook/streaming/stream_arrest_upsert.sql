SELECT DISTINCT ON (report_id) report_id, update_id, received_at, area_name, age, charge,
    disposition_description, count(DISTINCT update_id) OVER report AS versions,
    min(received_at) OVER report AS first_received_at
FROM arrest_updates WHERE report_id IS NOT NULL
WINDOW report AS (PARTITION BY report_id)
ORDER BY received_at DESC, update_id DESC
