-- uses: ratio_hotspots
SELECT lat, lon, marker FROM ratio_hotspots
