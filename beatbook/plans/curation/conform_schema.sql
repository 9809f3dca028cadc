-- uses: read_crimes
WITH typed AS (
    SELECT dr_no, reported_on AS date_rptd,
        TRY_CAST(regexp_extract(area, '^[0-9]+$') AS SMALLINT) AS area, area_name,
        TRY_CAST(COLUMNS('^(rpt_dist_no|part_1_2|crm_cd)$') AS SMALLINT), crm_cd_desc, mocodes,
        TRY_CAST(vict_age AS SMALLINT) AS vict_age, vict_sex, vict_descent,
        TRY_CAST(premis_cd AS SMALLINT) AS premis_cd, premis_desc, weapon_used_cd, weapon_desc,
        status, status_desc, TRY_CAST(COLUMNS('^crm_cd_[1-4]$') AS SMALLINT), address, cross_street,
        CASE WHEN isfinite(lat) THEN TRY_CAST(lat AS FLOAT) END AS lat,
        CASE WHEN isfinite(lon) THEN TRY_CAST(lon AS FLOAT) END AS lon,
        event_at AS datetime_occ,
        (date_occ IS NOT NULL AND event_date IS NULL)
            OR (time_occ IS NOT NULL AND since_midnight IS NULL) AS bad_time,
        r AS source
    FROM read_crimes r
)
SELECT * EXCLUDE (bad_time, source), bad_time
    OR (source.date_rptd IS NOT NULL AND date_rptd IS NULL)
    OR (source.area IS NOT NULL AND area IS NULL)
    OR list_count([rpt_dist_no, part_1_2, crm_cd, vict_age, premis_cd, crm_cd_1, crm_cd_2, crm_cd_3,
        crm_cd_4, lat, lon])
        < list_count([source.rpt_dist_no, source.part_1_2, source.crm_cd, source.vict_age,
            source.premis_cd, source.crm_cd_1, source.crm_cd_2, source.crm_cd_3, source.crm_cd_4,
            source.lat, source.lon]) AS bad_value
FROM typed
