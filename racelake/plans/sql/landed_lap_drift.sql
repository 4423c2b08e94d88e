-- uses: landed, timings
WITH lap_docs AS (
    SELECT series_id, season, circuit_id, doc ->> '$.round' AS round, json_extract(doc, '$.Laps[*]') AS laps
    FROM landed WHERE dataset = 'laps' AND doc IS NOT NULL
), published AS (
    SELECT series_id, season, circuit_id, lap, timing ->> '$.driverId' AS driver_id, count(*) AS copies,
        last([timing ->> '$.position', timing ->> '$.time'] ORDER BY slot, timing_slot) AS texts
    FROM (
        SELECT *, unnest(timing_list) AS timing, generate_subscripts(timing_list, 1) AS timing_slot
        FROM (
            SELECT series_id, season, circuit_id, slot, json_extract(item, '$.Timings[*]') AS timing_list,
                TRY_CAST(regexp_extract(item ->> '$.number', '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS lap
            FROM (SELECT *, unnest(laps) AS item, generate_subscripts(laps, 1) AS slot FROM lap_docs)
        )
    )
    WHERE lap IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
), served AS (
    SELECT series_id, season, d.circuit_id, lap, driver_id, [position_text, time_text] AS texts
    FROM lap_docs d JOIN timings USING (series_id, season, round)
), compared AS (
    SELECT series_id, season, circuit_id, copies, p.texts AS was, s.texts AS now
    FROM published p FULL JOIN served s USING (series_id, season, circuit_id, lap, driver_id)
)
SELECT series_id, season, circuit_id, coalesce(sum(copies - 1), 0)::BIGINT AS doubled,
    count(now) FILTER (was IS NULL) AS added, count(was) FILTER (now IS NULL) AS removed,
    count(was) FILTER (now IS NOT NULL AND was IS DISTINCT FROM now) AS changed,
    count(was) FILTER (was IS NOT DISTINCT FROM now) AS unchanged
FROM lap_docs LEFT JOIN compared USING (series_id, season, circuit_id)
GROUP BY ALL
