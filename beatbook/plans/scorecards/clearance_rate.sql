-- uses: neighborhood_safety
SELECT neighborhood, total_crimes, clearance_rate FROM neighborhood_safety
