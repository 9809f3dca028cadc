-- uses: valid_events
SELECT *, crimes / nullif(sum(crimes) OVER (PARTITION BY area_name), 0) AS crime_share,
    arrests / nullif(sum(arrests) OVER (PARTITION BY area_name), 0) AS arrest_share
FROM (
    SELECT area_name, isodow(event_at)::INT AS week_day, hour(event_at)::INT AS hour_of_day,
        count(*) FILTER (is_crime) AS crimes, count(*) FILTER (NOT is_crime) AS arrests
    FROM valid_events WHERE event_at IS NOT NULL GROUP BY ALL
)
