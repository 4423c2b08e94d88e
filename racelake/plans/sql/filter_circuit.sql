-- uses: calendar_races, worklist
SELECT series_id, season, circuit_id, race_index, round, race_name
FROM calendar_races JOIN worklist USING (series_id, season, circuit_id)
