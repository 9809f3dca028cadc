-- uses: judged_crimes curated_arrest
SELECT dr_no, reported_on AS date_rptd, area::SMALLINT AS area, area_name,
    rpt_dist_no::SMALLINT AS rpt_dist_no, part_1_2::SMALLINT AS part_1_2,
    crm_cd::SMALLINT AS crm_cd, crm_cd_desc, mocodes, vict_age::SMALLINT AS vict_age, vict_sex,
    vict_descent, premis_cd::SMALLINT AS premis_cd, premis_desc, weapon_used_cd, weapon_desc,
    status, status_desc, crm_cd_1::SMALLINT AS crm_cd_1, crm_cd_2::SMALLINT AS crm_cd_2,
    crm_cd_3::SMALLINT AS crm_cd_3, crm_cd_4::SMALLINT AS crm_cd_4, address, cross_street,
    lat::FLOAT AS lat, lon::FLOAT AS lon, event_at AS datetime_occ,
    EXISTS (FROM curated_arrest WHERE report_id = dr_no) AS was_arrested
FROM judged_crimes WHERE reason IS NULL
