-- uses: checkpoints
SELECT series_id, season, circuit_id, lap, len(timing_list) AS timings,
    coalesce(array_to_string([coalesce(t ->> '$.driverId', '?') FOR t IN timing_list], ','), '') AS drivers,
    next_offset, consistent
FROM (SELECT *, unnest(laps) AS lap, unnest(timing_lists) AS timing_list FROM checkpoints)
WHERE lap IS NOT NULL
