WITH winners AS (
    SELECT DISTINCT ON (dr_no) * FROM crime_updates WHERE dr_no IS NOT NULL
    ORDER BY received_at DESC, update_id DESC
)
SELECT dr_no, date_occ, area_name, crm_cd, mocodes, vict_age, premis_cd, status, update_id, outcome
FROM (
    SELECT *, 'kept' AS outcome FROM crime_current ANTI JOIN winners USING (dr_no)
    UNION ALL BY NAME
    SELECT *, if(dr_no IN (SELECT dr_no FROM crime_current), 'updated', 'inserted') AS outcome
    FROM winners
)
