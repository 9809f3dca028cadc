-- uses: area_outer_join
SELECT neighborhood, total_arrests, unique_charge_types, avg_arrestee_age
FROM area_outer_join WHERE total_arrests IS NOT NULL
