-- uses: timings, stops
WITH moves AS (
    SELECT series_id, season, round, driver_id, t.lap, t.position, p.position AS previous, EXISTS (
        SELECT 1 FROM stops s
        WHERE (s.series_id, s.season, s.round, s.driver_id) = (t.series_id, t.season, t.round, t.driver_id)
            AND s.lap IN (t.lap - 1, t.lap)
    ) AS stopped
    FROM timings t JOIN timings p USING (series_id, season, round, driver_id)
    WHERE t.lap >= 2 AND p.lap = t.lap - 1
)
SELECT series_id, season, round, lap, a.driver_id, b.driver_id AS passed_driver_id, a.position,
    a.stopped OR b.stopped AS pit_related
FROM moves a JOIN moves b USING (series_id, season, round, lap)
WHERE a.previous > b.previous AND a.position < b.position
