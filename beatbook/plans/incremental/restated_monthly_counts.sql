-- uses: calendar
WITH numbers AS (
    SELECT area_name, date_trunc('month', on_day)::DATE AS month_start,
        count(DISTINCT dr_no) FILTER (NOT is_new) AS previous_count,
        count(DISTINCT dr_no) FILTER (is_new) AS current_count,
        count(DISTINCT dr_no) - previous_count AS gained,
        count(DISTINCT dr_no) - current_count AS lost
    FROM (SELECT *, false AS is_new FROM crime_previous UNION ALL SELECT *, true FROM crime_current)
    JOIN calendar ON iso = date_occ[:10]
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
    GROUP BY 1, 2
)
SELECT * FROM numbers WHERE gained + lost > 0
