-- uses: ratio_surface
SELECT area, lat, lon, arrest_ratio FROM ratio_surface
