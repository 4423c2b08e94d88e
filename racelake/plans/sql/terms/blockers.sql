-- uses: worklist, unit_rounds, chain, responses, outcomes
-- For each watched unit, its downloads that have not finished.
SELECT series_id, season, u.circuit_id, dataset AS blocked_by, page_offset,
    if(stalled, 'stalled', coalesce(outcome, 'never_fetched')) AS reason,
    if(stalled, NULL, http_status) AS http_status, if(stalled, NULL, error) AS error
FROM (
    SELECT dataset, series_id, season, d.circuit_id, round, coalesce(c.next_offset <= c.page_offset, false) AS stalled,
        if(stalled, c.page_offset, coalesce(c.next_offset, 0))::INT AS page_offset
    FROM (
        SELECT 'calendar' AS dataset, series_id, season, circuit_id, '' AS round FROM worklist
        UNION ALL SELECT unnest(['results', 'pit_stops', 'laps']), series_id, season, circuit_id, round FROM unit_rounds
    ) d
    LEFT JOIN (
        SELECT * FROM chain QUALIFY page_offset = max(page_offset) OVER (PARTITION BY dataset, series_id, season, round)
    ) c USING (dataset, series_id, season, round)
    WHERE c.is_last IS NOT TRUE
) u
LEFT JOIN (
    SELECT * FROM responses JOIN outcomes USING (dataset, response_id)
    QUALIFY row_number() OVER (
        PARTITION BY dataset, series_id, season, round, page_offset ORDER BY attempt DESC, response_id DESC
    ) = 1
) USING (dataset, series_id, season, round, page_offset)
