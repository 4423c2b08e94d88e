-- uses: results, timings
WITH pairs AS (
    SELECT series_id, season, round, constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
        a.position - b.position AS places_apart
    FROM results a JOIN results b USING (series_id, season, round, constructor_id)
    WHERE a.driver_id < b.driver_id
), finishes AS (
    SELECT series_id, season, constructor_id, driver_a, driver_b, count(*) AS races,
        count(*) FILTER (places_apart < 0) AS a_ahead, count(*) FILTER (places_apart > 0) AS b_ahead
    FROM pairs GROUP BY ALL
), gaps AS (
    SELECT series_id, season, constructor_id, driver_a, driver_b, count(a_ms - b_ms) AS shared_laps,
        count(*) FILTER (a_ms < b_ms) AS a_faster_laps, median((a_ms - b_ms)::DOUBLE) AS median_gap_ms
    FROM pairs
    JOIN (SELECT series_id, season, round, lap, driver_id AS driver_a, time_ms AS a_ms FROM timings)
        USING (series_id, season, round, driver_a)
    JOIN (SELECT series_id, season, round, lap, driver_id AS driver_b, time_ms AS b_ms FROM timings)
        USING (series_id, season, round, driver_b, lap)
    GROUP BY ALL
)
SELECT finishes.*, coalesce(shared_laps, 0) AS shared_laps, coalesce(a_faster_laps, 0) AS a_faster_laps, median_gap_ms
FROM finishes LEFT JOIN gaps USING (series_id, season, constructor_id, driver_a, driver_b)
