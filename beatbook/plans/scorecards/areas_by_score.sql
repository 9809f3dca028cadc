-- uses: neighborhood_safety
SELECT * FROM neighborhood_safety ORDER BY safety_score DESC NULLS LAST, neighborhood NULLS LAST
