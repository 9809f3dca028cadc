-- Every value of the four downloads as text, one per row and column.
-- uses: raw_crimes raw_arrests
SELECT 'crime' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_crimes)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (era))))
UNION ALL
SELECT 'arrest', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_arrests)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (era))))
