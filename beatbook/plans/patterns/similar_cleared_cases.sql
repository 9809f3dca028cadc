-- uses: curated_crime
WITH reports AS MATERIALIZED (
    SELECT dr_no, was_arrested, area_name, crm_cd, datetime_occ::DATE AS on_day,
        list_distinct(list_filter(string_split(mocodes, ' '), lambda code: code <> '')) AS codes
    FROM curated_crime
), pairs AS (
    SELECT a.dr_no, b.dr_no AS lead_no, len(list_intersect(a.codes, b.codes))::INT AS shared_codes,
        shared_codes / (len(a.codes) + len(b.codes) - shared_codes) AS similarity,
        abs(a.on_day - b.on_day)::INT AS days_apart
    FROM reports a JOIN reports b USING (area_name, crm_cd)
    WHERE NOT a.was_arrested AND b.was_arrested
)
SELECT dr_no,
    row_number() OVER (PARTITION BY dr_no ORDER BY similarity DESC, days_apart, lead_no)::INT
        AS place,
    lead_no, shared_codes, similarity, days_apart
FROM pairs WHERE days_apart <= 365 AND shared_codes >= 2 AND similarity >= 0.5
QUALIFY place <= 3
