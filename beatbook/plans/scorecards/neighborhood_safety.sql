-- uses: area_outer_join
SELECT neighborhood, total_crimes, total_arrests,
    round(10000 * cleared_crimes / total_crimes) / 100 AS clearance_rate,
    CASE WHEN total_crimes > 1
        THEN (40 * coalesce(total_arrests, 0) + round(60 * cleared_crimes / total_crimes))
            / 100 / 1000
    END AS safety_score,
    unique_crime_types, unique_charge_types, avg_victim_age, avg_arrestee_age
FROM area_outer_join
