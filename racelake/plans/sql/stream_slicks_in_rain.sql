SELECT DISTINCT series_id, season, circuit_id, session_code, l.row_idx AS lap_row_idx, w.row_idx AS weather_row_idx,
    driver_number, compound, observed_at
FROM session_laps l
JOIN session_weather w USING (series_id, season, circuit_id, session_code)
WHERE compound IN ('SOFT', 'MEDIUM', 'HARD') AND raining
    AND observed_at >= lap_start_at AND observed_at < lap_start_at + to_microseconds(lap_time_us)
