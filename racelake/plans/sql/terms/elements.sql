-- uses: decoded
-- The races, results, stops or laps on every good response.
SELECT dataset, response_id, series_id, season, round, circuit_id, page_offset, fetched_at,
    unnest(items) AS item, generate_subscripts(items, 1) AS slot
FROM (SELECT *, json_extract(children, '$[*]') AS items FROM decoded WHERE good)
