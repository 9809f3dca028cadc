-- Crimes with a valid victim, with their block and whether a valid arrest has their number.
-- uses: read_crimes valid_arrests
SELECT *, coalesce(lat BETWEEN 30 AND 40 AND lon BETWEEN -120 AND -110, false) AS placed,
    TRY_CAST(floor(1000 * lat) AS INT) AS y, TRY_CAST(floor(1000 * lon) AS INT) AS x,
    EXISTS (FROM valid_arrests WHERE report_id = dr_no) AS cleared
FROM read_crimes WHERE valid
