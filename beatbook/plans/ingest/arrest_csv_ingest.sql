-- uses: accepted_records
SELECT line_id, f[1].long AS report_id, f[2].text AS report_type, f[5].text AS area_id,
    f[6].text AS area_name, f[7].whole AS reporting_district, f[8].whole AS age,
    f[9].text AS sex_code, f[10].text AS descent_code, f[11].whole AS charge_group_code,
    f[12].text AS charge_group_description, f[13].text AS arrest_type_code, f[14].text AS charge,
    f[15].text AS charge_description, f[16].text AS disposition_description, f[17].text AS address,
    f[18].text AS cross_street, f[19].degrees AS lat, f[20].degrees AS lon,
    f[21].text AS location_point, f[24].text AS booking_location,
    f[25].whole AS booking_location_code, f[3].on_day + f[4].since_midnight AS arrest_datetime,
    f[22].on_day + f[23].since_midnight AS booking_datetime
FROM accepted_records WHERE feed = 'arrest'
