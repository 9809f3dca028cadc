-- Every subset of up to four codes of every report is listed.
-- uses: curated_crime
WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT *
    FROM (SELECT dr_no, unnest(string_split(mocodes, ' ')) AS code FROM curated_crime)
    WHERE code <> ''
), shares AS MATERIALIZED (
    SELECT *, count(DISTINCT dr_no) OVER () AS baskets,
        count(*) OVER (PARTITION BY code) / baskets AS share
    FROM items
), subsets AS (
    SELECT dr_no, baskets, code AS codes, code AS last_code, 1 AS set_size, share AS chance
    FROM shares
    UNION ALL
    SELECT s.dr_no, s.baskets, codes || ' ' || code, code, set_size + 1, chance * share
    FROM subsets s JOIN shares i ON s.dr_no = i.dr_no AND code > last_code WHERE set_size < 4
)
SELECT codes, set_size, count(*) AS reports, reports / baskets AS support,
    support / min(chance) AS lift
FROM subsets WHERE set_size > 1
GROUP BY codes, set_size, baskets HAVING reports >= 5 AND reports * 5000 >= baskets
