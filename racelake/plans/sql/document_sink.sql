-- uses: sessions, weather_rows
SELECT series_id, season, circuit_id, count(*) AS records
FROM sessions JOIN weather_rows USING (series_id, season, circuit_id, session_code)
WHERE session_code = 'R'
GROUP BY ALL
