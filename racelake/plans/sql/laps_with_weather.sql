-- uses: weather_laps
SELECT series_id, season, circuit_id, session_code, driver_number, lap_number,
    observed_at, air_temp, track_temp, raining
FROM weather_laps
