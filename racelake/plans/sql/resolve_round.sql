-- uses: worklist, unit_rounds
SELECT series_id, season, circuit_id, round FROM worklist LEFT JOIN unit_rounds USING (series_id, season, circuit_id)
