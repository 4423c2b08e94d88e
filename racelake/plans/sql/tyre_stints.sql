-- uses: car_laps
SELECT series_id, season, circuit_id, session_code, driver_number, stint,
    min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps,
    first(compound ORDER BY uses DESC, compound) AS compound, first(tyre_life ORDER BY lap_number) AS start_life,
    count(*) FILTER (clean) AS clean_laps, avg(lap_time_us) FILTER (clean) / 1e6 AS mean_clean_s
FROM (
    SELECT *, count(compound) OVER (
        PARTITION BY series_id, season, circuit_id, session_code, driver_number, stint, compound
    ) AS uses
    FROM car_laps WHERE stint IS NOT NULL
)
GROUP BY ALL
