-- uses: neighborhood_safety
SELECT neighborhood, total_crimes, total_arrests, safety_score FROM neighborhood_safety
