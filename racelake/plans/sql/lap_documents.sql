-- uses: assembled, chains, merged_laps
SELECT series_id, season, round,
    r.first_races ->> '$[0].raceName' AS race_name,
    r.first_races ->> '$[0].Circuit.circuitName' AS circuit_name,
    r.first_races ->> '$[0].date' AS race_date,
    r.first_races ->> '$[0].time' AS race_time,
    total_laps,
    coalesce(string_agg(lap::VARCHAR, ',' ORDER BY lap), '') AS lap_numbers,
    coalesce(string_agg(len(timing_list)::VARCHAR, ',' ORDER BY lap), '') AS timing_counts
FROM assembled
JOIN (SELECT * FROM chains WHERE dataset = 'results') r USING (series_id, season, round)
LEFT JOIN merged_laps USING (series_id, season, round)
WHERE verdict = 'complete'
GROUP BY ALL
