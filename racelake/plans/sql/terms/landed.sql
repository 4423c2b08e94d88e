SELECT *,
    CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, CASE dataset
        WHEN 'calendar' THEN '$.MRData.RaceTable.Races'
        WHEN 'results' THEN '$.MRData.RaceTable.Races[0].Results'
        WHEN 'pit_stops' THEN '$.MRData.RaceTable.Races[0].PitStops'
        WHEN 'laps' THEN '$.Laps'
        WHEN 'weather' THEN '$.weather'
        ELSE '$.laps' END), 0)::BIGINT END AS records
FROM (
    SELECT *,
        parts[2] AS dataset,
        TRY_CAST(parts[3] AS INT) AS season,
        CASE WHEN len(parts) = 5 THEN parts[4] END AS circuit_id,
        CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'OBJECT' THEN TRY_CAST(content AS JSON) END AS doc
    FROM (SELECT *, string_split(object_key, '/') AS parts FROM lake_objects)
    WHERE parts[1] = 'bronze' AND regexp_full_match(parts[3], '[0-9]{4}') AND parts[-1] = parts[2] || '.json'
        AND (len(parts) = 4 AND parts[2] = 'calendar'
            OR len(parts) = 5 AND parts[4] <> '' AND parts[2] IN ('results', 'pit_stops', 'laps', 'weather', 'tyres'))
)
