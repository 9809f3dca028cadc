-- uses: accepted_records
SELECT line_id, f[1].long AS dr_no, f[2].on_day AS date_rptd, f[3].on_day AS date_occ,
    f[4].text AS time_occ, f[5].text AS area, f[6].text AS area_name, f[7].whole AS rpt_dist_no,
    f[8].whole AS part_1_2, f[9].whole AS crm_cd, f[10].text AS crm_cd_desc, f[11].text AS mocodes,
    f[12].whole AS vict_age, f[13].text AS vict_sex, f[14].text AS vict_descent,
    f[15].whole AS premis_cd, f[16].text AS premis_desc, f[17].whole AS weapon_used_cd,
    f[18].text AS weapon_desc, f[19].text AS status, f[20].text AS status_desc,
    f[21].whole AS crm_cd_1, f[22].whole AS crm_cd_2, f[23].whole AS crm_cd_3,
    f[24].whole AS crm_cd_4, f[25].text AS address, f[26].text AS cross_street,
    f[27].degrees AS lat, f[28].degrees AS lon
FROM accepted_records WHERE feed = 'crime'
