-- uses: calendar_report, race_page_report, laps_report, weather_report, tyres_report
SELECT dataset, series_id, season, circuit_id, status, records FROM race_page_report
UNION ALL SELECT 'calendar', series_id, season, circuit_id, status, races FROM calendar_report
UNION ALL SELECT 'laps', series_id, season, circuit_id, status, timings FROM laps_report
UNION ALL SELECT 'weather', series_id, season, circuit_id, status, weather_records FROM weather_report
UNION ALL SELECT 'tyres', series_id, season, circuit_id, status, lap_records FROM tyres_report
