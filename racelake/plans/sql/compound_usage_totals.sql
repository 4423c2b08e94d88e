-- uses: car_laps
SELECT *, laps / sum(laps) OVER (PARTITION BY grain, circuit_id, season) AS lap_share
FROM (
    SELECT ['circuit_season', 'circuit', 'season', 'all'][grouping(circuit_id, season) + 1] AS grain,
        circuit_id, season, kind AS compound, count(*) AS laps, count(*) FILTER (fresh_tyre) AS fresh_laps,
        count(DISTINCT tyre_set) FILTER (stint IS NOT NULL) AS tyre_sets
    FROM (
        SELECT *, (series_id, season, circuit_id, session_code, driver_number, stint) AS tyre_set,
            CASE WHEN upper(trim(compound, ' ')) IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
                THEN upper(trim(compound, ' ')) ELSE 'OTHER' END AS kind
        FROM car_laps
    )
    GROUP BY kind, CUBE (circuit_id, season)
)
