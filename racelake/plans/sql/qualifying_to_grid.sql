-- uses: car_laps, unit_rounds, results
WITH cars AS (
    SELECT series_id, season, circuit_id, driver_number, min(lap_time_us) FILTER (lap_time_us > 0) AS best_lap_us
    FROM car_laps WHERE session_code = 'Q' GROUP BY ALL
), ranked AS (
    SELECT *, true AS has_car, if(best_lap_us IS NULL, NULL, 1 + (
        SELECT count(*) FROM cars o
        WHERE (o.series_id, o.season, o.circuit_id) = (c.series_id, c.season, c.circuit_id)
            AND o.best_lap_us < c.best_lap_us
    ))::INT AS qualifying_rank
    FROM cars c
), starters AS (
    SELECT series_id, season, u.circuit_id, car_number AS driver_number, driver_id, grid
    FROM results JOIN unit_rounds u USING (series_id, season, round)
)
SELECT series_id, season, circuit_id, driver_number, driver_id, best_lap_us, qualifying_rank, grid,
    if(grid > 0, grid - qualifying_rank, NULL) AS places_lost,
    CASE WHEN driver_id IS NULL THEN 'no_result' WHEN has_car IS NULL THEN 'no_car'
        WHEN best_lap_us IS NULL THEN 'no_time' WHEN grid IS NULL OR grid < 0 THEN 'no_grid'
        WHEN grid = 0 THEN 'pit_lane' WHEN places_lost > 0 THEN 'demoted' WHEN places_lost < 0 THEN 'promoted'
        ELSE 'as_qualified' END AS verdict
FROM (FROM ranked FULL JOIN starters USING (series_id, season, circuit_id, driver_number))
SEMI JOIN (
    SELECT series_id, season, circuit_id FROM cars INTERSECT SELECT series_id, season, circuit_id FROM starters
) USING (series_id, season, circuit_id)
