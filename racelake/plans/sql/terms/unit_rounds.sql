-- uses: unit_races
SELECT series_id, season, circuit_id, round FROM unit_races WHERE round IS NOT NULL
