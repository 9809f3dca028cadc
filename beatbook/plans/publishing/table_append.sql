-- uses: arrest_timestamps
SELECT * FROM arrest_timestamps
