-- uses: unit_rounds, timings, results, car_laps
WITH service AS (
    SELECT series_id, season, u.circuit_id, r.car_number AS driver_number, t.lap AS lap_number, t.time_ms
    FROM unit_rounds u
    JOIN timings t USING (series_id, season, round)
    LEFT JOIN results r USING (series_id, season, round, driver_id)
), provider AS (
    SELECT * FROM car_laps WHERE session_code = 'R'
)
SELECT series_id, season, circuit_id, timings, car_laps, unmatched_timings,
    car_laps - matched_laps AS unmatched_car_laps, agreeing, differing, max_diff_us
FROM (
    SELECT series_id, season, circuit_id, count(*) AS timings,
        count(*) - count(row_idx) AS unmatched_timings, count(DISTINCT row_idx) AS matched_laps,
        count(*) FILTER (time_ms * 1000 = lap_time_us) AS agreeing,
        count(*) FILTER (time_ms * 1000 <> lap_time_us) AS differing,
        max(abs(time_ms * 1000 - lap_time_us)) AS max_diff_us
    FROM service LEFT JOIN provider USING (series_id, season, circuit_id, driver_number, lap_number)
    GROUP BY ALL
)
JOIN (
    SELECT series_id, season, circuit_id, count(*) AS car_laps FROM provider GROUP BY ALL
) USING (series_id, season, circuit_id)
