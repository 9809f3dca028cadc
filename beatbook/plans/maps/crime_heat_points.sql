-- uses: curated_crime
SELECT lat, lon, crm_cd_desc, datetime_occ FROM curated_crime
WHERE lat IS NOT NULL AND lon IS NOT NULL
