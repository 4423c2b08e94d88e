-- uses: checkpoints, unit_rounds, current_pages
SELECT u.circuit_id AS unit_circuit, p.*
FROM checkpoints c
JOIN unit_rounds u USING (series_id, season, circuit_id)
JOIN current_pages p
    ON (p.dataset, p.series_id, p.season, p.round) = ('laps', u.series_id, u.season, u.round)
    AND p.page_offset = CASE WHEN c.consistent THEN c.next_offset ELSE 0 END
UNION ALL
SELECT c.unit_circuit, p.*
FROM resumed_chain c
JOIN current_pages p
    ON (p.dataset, p.series_id, p.season, p.round) = (c.dataset, c.series_id, c.season, c.round)
    AND p.page_offset = c.next_offset
WHERE NOT c.is_last AND c.next_offset > c.page_offset
