-- uses: landed, sessions, tyre_rows
SELECT series_id, season, circuit_id,
    CASE WHEN records > 0 THEN 'kept' WHEN available > 0 THEN 'repaired' ELSE 'unrepairable' END AS action,
    records AS records_before, CASE WHEN action = 'repaired' THEN available ELSE records END AS records_after
FROM landed
LEFT JOIN (
    SELECT series_id, season, circuit_id, count(*) AS available
    FROM tyre_rows JOIN sessions USING (series_id, season, circuit_id, session_code)
    WHERE session_code = 'R'
    GROUP BY ALL
) USING (series_id, season, circuit_id)
WHERE dataset = 'tyres'
