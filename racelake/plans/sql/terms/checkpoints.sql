SELECT series_id, season, circuit_id,
    TRY_CAST(regexp_extract(doc ->> '$.next_offset', '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS next_offset,
    [TRY_CAST(regexp_extract(k, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) FOR k IN json_keys(doc, '$.voltas')] AS laps,
    json_extract(doc, '$.voltas.*') AS entries,
    [json_extract(entry, '$.Timings[*]') FOR entry IN entries] AS timing_lists,
    coalesce(len(flatten(timing_lists)) = next_offset, false) AS consistent
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'OBJECT' THEN TRY_CAST(content AS JSON) END AS doc
    FROM lap_checkpoints
)
