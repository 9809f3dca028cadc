-- Each line with its unquoted fields, or null if the fields found do not add up to the line.
WITH found AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1) AS quoted
    FROM feed_lines
)
SELECT * EXCLUDE (quoted), CASE WHEN array_to_string(quoted, ',') = line_text THEN list_transform(
    quoted, lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
) END AS fields
FROM found
