-- uses: raw_arrests
SELECT * EXCLUDE (era) FROM raw_arrests
