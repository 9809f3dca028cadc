-- uses: raw_values
WITH typed AS (
    SELECT *, column_name IN (
            'dr_no', 'rpt_dist_no', 'part_1_2', 'crm_cd', 'vict_age', 'premis_cd', 'weapon_used_cd',
            'crm_cd_1', 'crm_cd_2', 'crm_cd_3', 'crm_cd_4', 'lat', 'lon', 'report_id',
            'reporting_district', 'age', 'charge_group_code', 'booking_location_code'
        ) AS is_number,
        CASE WHEN is_number THEN TRY_CAST(value AS DOUBLE) END AS number
    FROM raw_values
)
SELECT feed || '_' || era AS source_table, column_name, count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT if(number = 0, '0', value)) AS distinct_count,
    min(number) AS min_number, max(number) AS max_number,
    max(length(value)::INT) FILTER (NOT is_number) AS max_length
FROM typed GROUP BY 1, 2
