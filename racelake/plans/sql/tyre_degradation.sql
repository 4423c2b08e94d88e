-- uses: car_laps
SELECT circuit_id, compound, count(DISTINCT (series_id, season, driver_number, stint)) AS runs, count(*) AS laps,
    sum(x * y) / sum(x * x) AS seconds_per_lap
FROM (
    SELECT *, tyre_life - avg(tyre_life) OVER run AS x, (lap_time_us - avg(lap_time_us) OVER run) / 1e6 AS y
    FROM car_laps
    WHERE clean AND session_code = 'R' AND stint IS NOT NULL AND tyre_life IS NOT NULL
        AND compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
    WINDOW run AS (PARTITION BY series_id, season, circuit_id, driver_number, stint, compound)
    QUALIFY count(DISTINCT tyre_life) OVER run >= 2
)
GROUP BY ALL
