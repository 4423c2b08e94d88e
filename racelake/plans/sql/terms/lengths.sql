-- uses: result_rows, chain, chains
SELECT series_id, season, round, max(laps) AS total_laps
FROM result_rows
SEMI JOIN chain USING (dataset, response_id)
SEMI JOIN (SELECT * FROM chains WHERE state = 'finished') USING (dataset, series_id, season, round)
GROUP BY ALL
HAVING count(laps) > 0 AND count(laps) = count(laps_text)
