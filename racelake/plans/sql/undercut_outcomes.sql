-- uses: timings, stops
WITH duels AS (
    SELECT series_id, season, round, a.driver_id AS attacker_id, d.driver_id AS defender_id,
        s.lap AS attack_lap, min(r.lap) AS reply_lap
    FROM stops s
    JOIN timings a USING (series_id, season, round, driver_id)
    JOIN timings d USING (series_id, season, round)
    JOIN stops r USING (series_id, season, round)
    WHERE a.lap = s.lap - 1 AND d.lap = a.lap AND d.position = a.position - 1
        AND r.driver_id = d.driver_id AND r.lap >= s.lap
    GROUP BY ALL
)
SELECT duels.*, a.position < d.position AS succeeded
FROM duels
LEFT JOIN (SELECT *, driver_id AS attacker_id, lap - 1 AS reply_lap FROM timings) a
    USING (series_id, season, round, attacker_id, reply_lap)
LEFT JOIN (SELECT *, driver_id AS defender_id, lap - 1 AS reply_lap FROM timings) d
    USING (series_id, season, round, defender_id, reply_lap)
WHERE reply_lap BETWEEN attack_lap + 1 AND attack_lap + 3
