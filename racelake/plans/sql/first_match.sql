-- uses: unit_races
SELECT series_id, season, circuit_id, race_index, round, race_name, race_date FROM unit_races
