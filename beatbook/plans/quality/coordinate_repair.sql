-- uses: raw_crimes raw_arrests
WITH keyed AS (
    SELECT *, nullif(translate(trim(regexp_replace(address, ' +', ' ', 'g'), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS address_key,
        coalesce(lat BETWEEN 30 AND 40 AND lon BETWEEN -120 AND -110, false) AS placed
    FROM (
        SELECT 'crime' AS feed, dr_no AS report_no, address, lat, lon FROM raw_crimes
        UNION ALL SELECT 'arrest', report_id, address, lat, lon FROM raw_arrests
    )
), best AS (
    SELECT DISTINCT ON (address_key) address_key, round(lat * 10000) AS y, round(lon * 10000) AS x,
        count(*) AS n
    FROM keyed WHERE placed GROUP BY ALL ORDER BY n DESC, y, x
)
SELECT feed, report_no, address_key, y / 10000 AS lat, x / 10000 AS lon, coalesce(n, 0) AS support
FROM keyed LEFT JOIN best USING (address_key) WHERE NOT placed
