-- uses: car_laps
SELECT circuit_id, session_code,
    (row_number() OVER (
        PARTITION BY circuit_id, session_code ORDER BY lap_time_us, series_id, season, row_idx
    ))::INT AS place,
    series_id, season, driver_number, lap_number, compound, lap_time_us
FROM car_laps
WHERE lap_time_us > 0
QUALIFY place <= 10
