-- uses: worklist, landed, unit_rounds, lengths, assembled
SELECT series_id, season, circuit_id,
    CASE WHEN d.object_key IS NOT NULL THEN 'already_landed'
        WHEN u.round IS NULL THEN 'no_round'
        WHEN n.total_laps IS NULL THEN 'no_length'
        WHEN a.state IS DISTINCT FROM 'finished' THEN 'interrupted'
        WHEN a.verdict <> 'complete' THEN a.verdict
        ELSE 'written' END AS status,
    CASE WHEN status <> 'already_landed' THEN u.round END AS round,
    CASE WHEN status <> 'already_landed' THEN n.total_laps END AS total_laps,
    CASE WHEN status = 'written' THEN a.timings END AS timings
FROM worklist
LEFT JOIN (SELECT * FROM landed WHERE dataset = 'laps') d USING (series_id, season, circuit_id)
LEFT JOIN unit_rounds u USING (series_id, season, circuit_id)
LEFT JOIN lengths n USING (series_id, season, round)
LEFT JOIN assembled a USING (series_id, season, round)
