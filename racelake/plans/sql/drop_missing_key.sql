-- uses: tyre_rows
SELECT series_id, season, circuit_id, session_code, row_idx, driver_number, lap_number FROM tyre_rows
