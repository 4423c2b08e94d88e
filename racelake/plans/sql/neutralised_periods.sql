-- uses: car_laps
WITH periods AS (
    SELECT series_id, season, circuit_id, session_code, lap_number,
        lap_number - row_number() OVER (PARTITION BY series_id, season, circuit_id, session_code ORDER BY lap_number)
            AS period
    FROM car_laps
    GROUP BY series_id, season, circuit_id, session_code, lap_number
    HAVING 2 * count(*) FILTER (track_status != '1') > count(track_status)
), laps AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, season, circuit_id, session_code, period, track_status) AS votes
    FROM car_laps JOIN periods USING (series_id, season, circuit_id, session_code, lap_number)
)
SELECT series_id, season, circuit_id, session_code, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
    count(*) AS car_laps,
    first(track_status ORDER BY votes DESC, track_status) FILTER (track_status != '1') AS track_status,
    min(lap_start_at) AS started_at, count(pit_in_us) AS pit_stops,
    coalesce(string_agg(driver_number, ',' ORDER BY lap_number, driver_number) FILTER (pit_in_us IS NOT NULL), '')
        AS pitted_cars
FROM laps GROUP BY series_id, season, circuit_id, session_code, period
