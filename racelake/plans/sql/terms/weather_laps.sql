-- uses: car_laps, readings
SELECT l.*, r.observed_at, r.raining,
    if(isnan(r.air_temp), NULL, r.air_temp) AS air_temp, if(isnan(r.track_temp), NULL, r.track_temp) AS track_temp
FROM car_laps l
LEFT JOIN readings r
    ON (r.series_id, r.season, r.circuit_id, r.session_code) = (l.series_id, l.season, l.circuit_id, l.session_code)
    AND r.observed_at BETWEEN l.lap_start_at - INTERVAL 300 SECOND AND l.lap_start_at
QUALIFY row_number() OVER (
    PARTITION BY l.series_id, l.season, l.circuit_id, l.session_code, l.row_idx ORDER BY r.observed_at DESC
) = 1
