-- uses: car_laps, unit_rounds, results
SELECT s.circuit_id, strategy, count(*) AS starts, count(*) FILTER (position = 1) AS wins,
    avg(position) AS mean_position
FROM (
    SELECT series_id, season, circuit_id, driver_number AS car_number,
        string_agg(coalesce(compound, '?'), '>' ORDER BY stint) AS strategy
    FROM (
        SELECT series_id, season, circuit_id, driver_number, stint,
            first(compound ORDER BY compound IS NULL, lap_number) AS compound
        FROM car_laps WHERE session_code = 'R' AND stint IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
) s
JOIN unit_rounds USING (series_id, season, circuit_id)
JOIN results USING (series_id, season, round, car_number)
WHERE position IS NOT NULL
GROUP BY ALL
