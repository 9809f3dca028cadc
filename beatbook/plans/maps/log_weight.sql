-- uses: ratio_surface
SELECT lat, lon, normalized_ratio FROM ratio_surface
