-- uses: worklist, landed
SELECT dataset, series_id, season, count(entries) AS wanted,
    count(entries) FILTER (object_key IS NOT NULL) AS landed, count(*) - count(entries) AS unwanted,
    coalesce(string_agg(circuit_id, ',' ORDER BY circuit_id) FILTER (object_key IS NULL), '') AS to_backfill
FROM (
    SELECT *, unnest(['results', 'pit_stops', 'laps']) AS dataset FROM worklist
    UNION ALL
    SELECT *, unnest(['weather', 'tyres']) FROM worklist WHERE season >= 2018
)
FULL JOIN (SELECT * FROM landed WHERE dataset <> 'calendar') USING (dataset, series_id, season, circuit_id)
GROUP BY ALL
