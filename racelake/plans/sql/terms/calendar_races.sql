-- uses: calendars, chain, elements
SELECT series_id, season,
    (row_number() OVER (PARTITION BY series_id, season ORDER BY page_offset, slot) - 1)::INT AS race_index,
    item ->> '$.round' AS round,
    item ->> '$.raceName' AS race_name,
    item ->> '$.Circuit.circuitId' AS circuit_id,
    item ->> '$.Circuit.circuitName' AS circuit_name,
    item ->> '$.Circuit.Location.locality' AS locality,
    item ->> '$.Circuit.Location.country' AS country,
    item ->> '$.date' AS race_date,
    item ->> '$.time' AS race_time
FROM elements
SEMI JOIN chain USING (dataset, response_id)
SEMI JOIN calendars USING (series_id, season)
WHERE dataset = 'calendar'
