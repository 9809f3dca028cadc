-- One row per field of each record of the right width, read as every type that a field can have.
-- uses: split_lines calendar clocks
WITH listed AS (
    SELECT line_id, feed, nullif(unnest(fields), '') AS field,
        generate_subscripts(fields, 1) AS place
    FROM split_lines
    WHERE line_no <> 1 AND len(fields) = CASE feed WHEN 'crime' THEN 28 WHEN 'arrest' THEN 25 END
)
SELECT line_id, feed, place, field AS text,
    TRY_CAST(regexp_extract(field, '^-?[0-9]+$') AS BIGINT) AS long,
    TRY_CAST(long AS INT) AS whole,
    list_filter(
        [TRY_CAST(regexp_extract(field, '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE)], lambda v: isfinite(v)
    )[1] AS degrees,
    coalesce(iso_days.on_day, us_days.on_day) AS on_day, since_midnight
FROM listed
LEFT JOIN calendar iso_days ON iso_days.iso = field[:10]
LEFT JOIN calendar us_days ON us_days.us = field[:10]
LEFT JOIN clocks ON clocks.text = field
