-- uses: landed
SELECT series_id, object_key, dataset, records,
    TRY_CAST(regexp_extract(json_extract_string(doc, CASE dataset
        WHEN 'laps' THEN '$.totalLaps'
        WHEN 'weather' THEN '$.weather_records'
        WHEN 'tyres' THEN '$.lap_records'
        ELSE '$.MRData.total' END), '^ *([+-]?[0-9]{1,9}) *$', 1) AS BIGINT) AS declared,
    CASE WHEN doc IS NULL THEN 'unreadable'
        WHEN records = 0 THEN 'empty'
        WHEN records < declared THEN 'short'
        WHEN records > declared THEN 'excess'
        ELSE 'ok' END AS verdict
FROM landed
