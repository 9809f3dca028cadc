SELECT DISTINCT c.update_id AS crime_update_id, a.update_id AS arrest_update_id, dr_no, c.area_name,
    charge, (epoch_us(a.received_at) - epoch_us(c.received_at)) // 1000000 AS lag_seconds
FROM crime_updates c JOIN arrest_updates a ON dr_no = report_id
WHERE a.received_at BETWEEN c.received_at - INTERVAL 30 DAY AND c.received_at + INTERVAL 30 DAY
    AND vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
    AND age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
