-- uses: cell_outer_join
SELECT *,
    round(1000 * (coalesce(arrests, 0) + 1) / (coalesce(crimes, 0) + 1)) / 1000 AS arrest_ratio,
    ln(1 + arrest_ratio) AS normalized_ratio
FROM cell_outer_join
