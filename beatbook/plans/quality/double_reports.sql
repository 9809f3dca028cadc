-- uses: curated_crime
WITH keyed AS (
    SELECT *, translate(trim(regexp_replace(address, ' +', ' ', 'g'), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS address_key
    FROM curated_crime WHERE datetime_occ IS NOT NULL AND crm_cd IS NOT NULL
)
SELECT dr_no, min(dr_no) OVER incident AS incident_no, count(*) OVER incident AS group_size
FROM keyed WHERE address_key <> ''
WINDOW incident AS (PARTITION BY datetime_occ, crm_cd, vict_age, vict_sex, address_key)
QUALIFY group_size > 1
