-- uses: ratio_surface
SELECT *, row_number() OVER (ORDER BY arrest_ratio, area NULLS LAST, lat, lon)::INT AS place
FROM ratio_surface QUALIFY place <= 5
