-- uses: curated_crime curated_arrest
WITH cases AS (
    SELECT c.area_name, was_arrested, (if(was_arrested, arrest_datetime, greatest(
        (SELECT max(datetime_occ) FROM curated_crime),
        (SELECT max(arrest_datetime) FROM curated_arrest)
    ))::DATE - datetime_occ::DATE)::INT AS elapsed_days
    FROM curated_crime c LEFT JOIN curated_arrest ON dr_no = report_id
    WHERE c.area_name IS NOT NULL AND elapsed_days >= 0
), steps AS (
    SELECT area_name, elapsed_days, at_risk, count(*) AS arrested
    FROM (
        SELECT *, count(*) OVER (PARTITION BY area_name ORDER BY elapsed_days DESC) AS at_risk
        FROM cases
    )
    WHERE was_arrested GROUP BY ALL
)
SELECT *, product(1 - arrested / at_risk) OVER (PARTITION BY area_name ORDER BY elapsed_days)
    AS still_open
FROM steps
