-- uses: car_laps
SELECT series_id, season, circuit_id, session_code, driver_number, count(*) AS laps, count(DISTINCT stint) AS stints,
    max(lap_number) AS last_lap, last(compound ORDER BY lap_number) AS compound,
    last(tyre_life ORDER BY lap_number) AS tyre_life, min(lap_time_us) FILTER (lap_time_us > 0) AS best_lap_us
FROM car_laps
GROUP BY ALL
