-- uses: stops
SELECT series_id, season, round, driver_id, stop_no, circuit_id, lap, time_of_day, duration_ms FROM stops
