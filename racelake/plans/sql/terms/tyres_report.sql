-- uses: worklist, landed, sessions, tyre_rows
SELECT series_id, season, circuit_id,
    CASE WHEN d.object_key IS NOT NULL THEN 'already_landed'
        WHEN s.session_code IS NULL THEN 'no_session'
        ELSE 'written' END AS status,
    CASE WHEN status = 'written' THEN s.event_name END AS event_name,
    CASE WHEN status = 'written' THEN s.circuit_name END AS circuit,
    CASE WHEN status = 'written' THEN coalesce(t.lap_records, 0) END AS lap_records,
    CASE WHEN status = 'written' THEN coalesce(t.compounds, '') END AS compounds,
    CASE WHEN status = 'written' THEN t.last_driver END AS last_driver
FROM worklist
LEFT JOIN (SELECT * FROM landed WHERE dataset = 'tyres') d USING (series_id, season, circuit_id)
LEFT JOIN (SELECT * FROM sessions WHERE session_code = 'R') s USING (series_id, season, circuit_id)
LEFT JOIN (
    SELECT series_id, season, circuit_id, count(*) AS lap_records,
        string_agg(DISTINCT compound, '|' ORDER BY compound) AS compounds,
        last(driver ORDER BY row_idx) AS last_driver
    FROM tyre_rows WHERE session_code = 'R' GROUP BY ALL
) t USING (series_id, season, circuit_id)
WHERE season >= 2018
