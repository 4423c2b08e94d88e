-- uses: unit_races
SELECT series_id, season, circuit_id, round, race_name, race_index, meetings FROM unit_races
