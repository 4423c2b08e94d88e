-- uses: timings
SELECT series_id, season, round, driver_id, lap, circuit_id, position, time_ms FROM timings
