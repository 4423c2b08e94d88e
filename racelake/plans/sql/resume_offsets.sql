-- uses: worklist, unit_rounds, landed, chains
SELECT series_id, season, circuit_id, round, coalesce(c.state, 'waiting') AS state, coalesce(c.pages, 0) AS pages,
    CASE WHEN coalesce(c.state, 'waiting') = 'waiting' THEN coalesce(c.next_offset, 0) END AS next_offset
FROM worklist
JOIN unit_rounds USING (series_id, season, circuit_id)
ANTI JOIN (SELECT * FROM landed WHERE dataset = 'laps') USING (series_id, season, circuit_id)
LEFT JOIN (SELECT * FROM chains WHERE dataset = 'laps') c USING (series_id, season, round)
