-- uses: lengths, chains
SELECT series_id, season, round,
    first_races ->> '$[0].raceName' AS race_name, first_races ->> '$[0].Circuit' AS circuit,
    first_races ->> '$[0].date' AS race_date, first_races ->> '$[0].time' AS race_time, total_laps
FROM lengths JOIN chains USING (series_id, season, round)
WHERE dataset = 'results'
