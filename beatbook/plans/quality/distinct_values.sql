-- uses: raw_crimes raw_arrests
SELECT 'crime' AS feed, 'vict_sex' AS column_name, vict_sex AS value FROM raw_crimes
UNION SELECT 'arrest', 'sex_code', sex_code FROM raw_arrests
UNION SELECT 'arrest', 'arrest_type_code', arrest_type_code FROM raw_arrests
