-- uses: area_outer_join
SELECT neighborhood, total_crimes, cleared_crimes, unique_crime_types, avg_victim_age
FROM area_outer_join WHERE total_crimes IS NOT NULL
