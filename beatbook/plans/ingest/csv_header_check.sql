-- uses: split_lines
WITH listed AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS field_no, feed,
        unnest(fields) AS raw_name
    FROM split_lines WHERE line_no = 1 AND line_text <> ''
), cleaned AS (
    SELECT *, replace(raw_name, ' ', '') AS clean_name,
        count(*) OVER (PARTITION BY feed, field_no, clean_name) AS files
    FROM listed
)
SELECT * EXCLUDE (files),
    count(*) OVER (PARTITION BY file_name,
        translate(clean_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) > 1
        AS collides,
    first(clean_name) OVER (PARTITION BY feed, field_no ORDER BY files DESC, clean_name)
        AS usual_name,
    clean_name <> usual_name AS drifted
FROM cleaned
