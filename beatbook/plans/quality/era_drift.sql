-- uses: raw_values
WITH counts AS (
    SELECT feed, column_name, count(*) FILTER (era = 'archive') AS a,
        count(*) FILTER (era = 'current') AS c
    FROM raw_values
    WHERE column_name IN ('area_name', 'crm_cd', 'crm_cd_desc', 'premis_cd', 'vict_sex', 'address',
        'charge_group_code', 'charge')
    GROUP BY feed, column_name, value
), shares AS (
    SELECT *, a / nullif(sum(a) OVER w, 0) AS p, c / nullif(sum(c) OVER w, 0) AS q, (p + q) / 2 AS m
    FROM counts WINDOW w AS (PARTITION BY feed, column_name)
)
SELECT feed, column_name, sum(abs(p - q)) / 2 AS total_variation,
    (sum(p * log2(nullif(p, 0) / m)) + sum(q * log2(nullif(q, 0) / m))) / 2 AS js_divergence,
    count(*) FILTER (a = 0) AS new_values, count(*) FILTER (c = 0) AS lost_values
FROM shares GROUP BY 1, 2
