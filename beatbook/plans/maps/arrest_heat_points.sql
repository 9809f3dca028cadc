-- uses: curated_arrest
SELECT lat, lon, charge_group_description, arrest_datetime FROM curated_arrest
WHERE lat IS NOT NULL AND lon IS NOT NULL
