-- uses: worklist, unit_rounds, landed
SELECT DISTINCT series_id, format('bronze/calendar/{}/calendar.json', season) AS object_key,
    'calendar' AS dataset, season, NULL AS circuit_id,
    format('https://api.timing.example/{}/{}/races/', series_id, season) AS url
FROM worklist
UNION ALL
SELECT series_id, format('bronze/{0}/{1}/{2}/{0}.json', dataset, season, circuit_id), dataset, season, circuit_id,
    format('https://api.timing.example/{}/{}/{}/{}', series_id, season, round, resource)
FROM (
    SELECT *, unnest(['results', 'pit_stops', 'laps']) AS dataset,
        unnest(['results/', 'pitstops/', 'laps/?limit=100&offset=0']) AS resource
    FROM worklist JOIN unit_rounds USING (series_id, season, circuit_id)
)
ANTI JOIN (SELECT * FROM landed WHERE dataset = 'laps') USING (dataset, series_id, season, circuit_id)
