-- Arrests of a valid person, with their block if they lie in the region.
-- uses: read_arrests
SELECT *, coalesce(lat BETWEEN 30 AND 40 AND lon BETWEEN -120 AND -110, false) AS placed,
    TRY_CAST(floor(1000 * lat) AS INT) AS y, TRY_CAST(floor(1000 * lon) AS INT) AS x
FROM read_arrests WHERE valid
