-- uses: weather_report
SELECT * FROM weather_report
