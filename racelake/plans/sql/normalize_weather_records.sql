-- uses: weather_rows
SELECT * EXCLUDE (row_idx) FROM weather_rows
