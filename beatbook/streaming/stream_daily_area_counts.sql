-- uses: calendar
WITH latest AS (
    SELECT DISTINCT ON (dr_no) *, min(received_at) OVER (PARTITION BY dr_no)::DATE AS first_on
    FROM crime_updates WHERE dr_no IS NOT NULL ORDER BY received_at DESC, update_id DESC
)
SELECT area_name, on_day AS occurred_on, count(*) AS crimes,
    count(*) FILTER (first_on > on_day + 7) AS late_crimes
FROM latest JOIN calendar ON iso = date_occ[:10]
WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
GROUP BY 1, 2
