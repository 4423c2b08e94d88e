-- uses: timings
SELECT *, (row_number() OVER on_track)::INT AS place,
    elapsed_ms - min(elapsed_ms) OVER on_track AS gap_ms, elapsed_ms - lag(elapsed_ms) OVER on_track AS interval_ms
FROM (
    SELECT series_id, season, round, driver_id, t.lap, sum(e.time_ms)::BIGINT AS elapsed_ms
    FROM timings t JOIN timings e USING (series_id, season, round, driver_id)
    WHERE e.lap BETWEEN 1 AND t.lap
    GROUP BY series_id, season, round, driver_id, t.lap
    HAVING count(e.time_ms) = t.lap
)
WINDOW on_track AS (PARTITION BY series_id, season, round, lap ORDER BY elapsed_ms, driver_id)
