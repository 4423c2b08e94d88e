SELECT DISTINCT series_id, season, circuit_id, session_code, row_idx, driver, driver_number,
    if(isnan(lap_number), NULL, lap_number) AS lap_number, if(isnan(stint), NULL, stint) AS stint, compound,
    if(isnan(tyre_life), NULL, tyre_life) AS tyre_life, fresh_tyre, team,
    replace(strftime(lap_start_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS lap_start_at,
    lap_time_us / 1e6 AS lap_time, pit_in_us / 1e6 AS pit_in, pit_out_us / 1e6 AS pit_out,
    if(isnan(speed_trap), NULL, speed_trap) AS speed_trap, track_status
FROM session_laps
