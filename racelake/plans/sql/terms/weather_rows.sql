SELECT series_id, season, circuit_id, session_code, row_idx,
    row_number() OVER (PARTITION BY series_id, season, circuit_id, session_code ORDER BY row_idx) - 1 AS record_index,
    elapsed_us / 1e6 AS elapsed,
    replace(strftime(observed_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS observed_at,
    if(isnan(air_temp), NULL, air_temp) AS air_temp,
    if(isnan(track_temp), NULL, track_temp) AS track_temp,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
    raining, note
FROM (SELECT DISTINCT * FROM session_weather)
