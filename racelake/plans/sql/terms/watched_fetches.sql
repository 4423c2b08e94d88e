-- uses: worklist, unit_rounds, replayed, responses
SELECT dataset, w.series_id, w.season, w.round, coalesce(r.page_offset, 0) AS page_offset,
    http_status, body, error, coalesce(outcome, 'no_answer') AS outcome
FROM (
    SELECT 'calendar' AS dataset, series_id, season, '' AS round FROM worklist
    UNION
    SELECT unnest(['results', 'pit_stops', 'laps']), series_id, season, round
    FROM worklist JOIN unit_rounds USING (series_id, season, circuit_id)
) w
LEFT JOIN (SELECT * FROM replayed WHERE step > 0) r USING (dataset, series_id, season, round)
LEFT JOIN responses USING (dataset, response_id)
