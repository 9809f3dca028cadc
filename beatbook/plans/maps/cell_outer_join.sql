-- uses: crime_cell_counts arrest_cell_counts
SELECT * FROM crime_cell_counts FULL JOIN arrest_cell_counts USING (area, lat, lon)
