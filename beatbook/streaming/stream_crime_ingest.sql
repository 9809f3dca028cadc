-- uses: calendar clocks
SELECT DISTINCT update_id, received_at, dr_no, area_name, crm_cd,
    on_day + since_midnight AS datetime_occ,
    CASE WHEN dr_no IS NULL THEN 'null_key'
        WHEN (vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')) IS NOT TRUE
            THEN 'invalid_person'
        WHEN list_count([date_occ, time_occ]) > list_count([iso, text]) THEN 'bad_time'
        ELSE 'accepted' END AS outcome
FROM crime_updates LEFT JOIN calendar ON iso = date_occ[:10] LEFT JOIN clocks ON text = time_occ
