-- uses: responses
SELECT *,
    coalesce(http_status = 200 AND error IS NULL AND NOT malformed
        AND (dataset <> 'laps' OR json_array_length(races) > 0), false) AS good,
    next_offset >= total AS is_last,
    CASE dataset
        WHEN 'calendar' THEN races
        WHEN 'results' THEN races -> '$[0].Results'
        WHEN 'pit_stops' THEN races -> '$[0].PitStops'
        ELSE races -> '$[0].Laps'
    END AS children
FROM (
    SELECT *,
        doc IS NULL OR list_count(paging) < list_count(paging_text) AS malformed,
        coalesce(paging[1], 0) AS total,
        coalesce(paging[2], page_offset) + coalesce(paging[3], 100) AS next_offset,
        CASE WHEN json_type(doc, '$.MRData.RaceTable.Races') = 'ARRAY'
            THEN doc -> '$.MRData.RaceTable.Races' END AS races
    FROM (
        SELECT *,
            json_extract_string(doc, ['$.MRData.total', '$.MRData.offset', '$.MRData.limit']) AS paging_text,
            [TRY_CAST(regexp_extract(t, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) FOR t IN paging_text] AS paging
        FROM (
            SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
            FROM responses
        )
    )
)
