-- uses: merged_laps
SELECT series_id, season, round, lap, lap::VARCHAR AS number, fragments, len(timing_list) AS timings,
    coalesce(array_to_string([coalesce(t ->> '$.driverId', '?') FOR t IN timing_list], ','), '') AS drivers,
    coalesce(array_to_string([coalesce(t ->> '$.time', '?') FOR t IN timing_list], ','), '') AS times
FROM merged_laps
