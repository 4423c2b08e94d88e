-- uses: results
SELECT series_id, season, round, driver_id, circuit_id, constructor_id, car_number, status, grid, position, laps,
    race_ms, points::DOUBLE AS points, fastest_lap_ms
FROM results
