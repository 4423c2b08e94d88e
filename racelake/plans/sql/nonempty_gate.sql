-- uses: weather_report
SELECT series_id, season, circuit_id, status FROM weather_report
