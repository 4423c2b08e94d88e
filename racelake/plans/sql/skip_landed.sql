-- uses: worklist, landed
SELECT series_id, season, circuit_id FROM worklist
EXCEPT
SELECT series_id, season, circuit_id FROM landed WHERE dataset = 'laps'
