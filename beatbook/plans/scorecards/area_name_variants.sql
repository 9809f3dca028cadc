-- uses: raw_crimes raw_arrests
WITH spellings AS (
    SELECT TRY_CAST(regexp_extract(code, '^[0-9]+$') AS SMALLINT) AS area_code, area_name,
        count(*) FILTER (is_crime) AS crimes, count(*) FILTER (NOT is_crime) AS arrests
    FROM (
        SELECT area AS code, area_name, true AS is_crime FROM raw_crimes
        UNION ALL SELECT area_id, area_name, false FROM raw_arrests
    )
    GROUP BY ALL
)
SELECT *,
    first(area_name) OVER (PARTITION BY area_code ORDER BY crimes + arrests DESC, area_name)
        AS usual_name
FROM spellings WHERE area_code IS NOT NULL AND area_name IS NOT NULL
