-- Valid crimes and arrests together.
-- uses: valid_crimes valid_arrests
SELECT *, true AS is_crime FROM valid_crimes
UNION ALL BY NAME
SELECT *, false AS is_crime FROM valid_arrests
