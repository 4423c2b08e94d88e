SELECT DISTINCT series_id, season, circuit_id, session_code, row_idx,
    driver, driver_number, lap_number, stint, compound, tyre_life, fresh_tyre
FROM session_laps
