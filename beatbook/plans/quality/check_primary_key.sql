-- uses: valid_events
WITH numbered AS (
    SELECT if(is_crime, 'crime', 'arrest') AS feed, coalesce(dr_no, report_id) AS number,
        count(number) OVER (PARTITION BY feed, number) AS uses
    FROM valid_events
)
SELECT feed, count(uses) AS row_count, count(*) FILTER (uses = 0) AS null_keys,
    count(*) FILTER (uses <> 1) AS bad_key_rows, bad_key_rows = 0 AS passed
FROM unnest(['crime', 'arrest']) AS feeds(feed) LEFT JOIN numbered USING (feed)
GROUP BY feed
