-- uses: judged_arrests
SELECT report_id, report_type, area_id::SMALLINT AS area_id, area_name,
    reporting_district::SMALLINT AS reporting_district, age::BIGINT AS age, sex_code, descent_code,
    charge_group_code::SMALLINT AS charge_group_code, charge_group_description, arrest_type_code,
    charge, charge_description, disposition_description, address, cross_street, lat, lon,
    location_point, booking_location, booking_location_code::BIGINT AS booking_location_code,
    event_at AS arrest_datetime, booked_at AS booking_datetime
FROM judged_arrests WHERE reason IS NULL
