-- uses: worklist
SELECT series_id, season, circuit_id, coalesce(lap_rows, 0) AS lap_rows, coalesce(weather_rows, 0) AS weather_rows
FROM worklist
LEFT JOIN (
    SELECT series_id, season, circuit_id, count(DISTINCT row_idx) AS lap_rows
    FROM session_laps WHERE session_code = 'R' GROUP BY ALL
) USING (series_id, season, circuit_id)
LEFT JOIN (
    SELECT series_id, season, circuit_id, count(DISTINCT row_idx) AS weather_rows
    FROM session_weather WHERE session_code = 'R' GROUP BY ALL
) USING (series_id, season, circuit_id)
WHERE season >= 2018
