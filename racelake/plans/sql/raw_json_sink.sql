-- uses: chain, chains
SELECT series_id, season, round,
    (row_number() OVER (PARTITION BY series_id, season, round ORDER BY page_offset) - 1)::INT AS part,
    coalesce(json_array_length(children), 0)::BIGINT AS records
FROM chain SEMI JOIN (SELECT * FROM chains WHERE state = 'finished') USING (dataset, series_id, season, round)
WHERE dataset = 'results'
