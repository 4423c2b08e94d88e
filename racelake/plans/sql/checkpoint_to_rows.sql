-- uses: checkpoints
SELECT series_id, season, circuit_id, lap, entry ->> '$.Timings' AS timings_json
FROM (SELECT *, unnest(laps) AS lap, unnest(entries) AS entry FROM checkpoints)
WHERE lap IS NOT NULL
