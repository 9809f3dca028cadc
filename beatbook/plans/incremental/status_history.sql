WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY received_at, update_id) AS step,
        step - row_number() OVER (PARTITION BY dr_no, status ORDER BY received_at, update_id) AS run
    FROM (SELECT DISTINCT * FROM crime_updates WHERE dr_no IS NOT NULL)
), periods AS (
    SELECT dr_no, status, min(step) AS step, min(received_at) AS valid_from, count(*) AS updates
    FROM runs GROUP BY dr_no, status, run
)
SELECT dr_no, row_number() OVER report::INT AS period_no, status, valid_from,
    lead(valid_from) OVER report AS valid_to, updates
FROM periods WINDOW report AS (PARTITION BY dr_no ORDER BY step)
