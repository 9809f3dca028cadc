-- uses: curated_crime curated_arrest neighborhood_safety
WITH filled AS (
    SELECT 'crime' AS dataset, list_value(*COLUMNS(*)) AS counts
    FROM (SELECT count(*), count(COLUMNS(*)) FROM curated_crime)
    UNION ALL SELECT 'arrest', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(COLUMNS(*)) FROM curated_arrest)
    UNION ALL SELECT 'neighborhood_safety', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(COLUMNS(*)) FROM neighborhood_safety)
)
SELECT dataset, counts[1] AS row_count,
    (counts[1] * len(counts) - list_sum(counts))::BIGINT AS null_values
FROM filled
