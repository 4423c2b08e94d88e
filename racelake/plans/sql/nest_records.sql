-- uses: tyre_json
SELECT series_id, season, circuit_id, session_code, '[' || string_agg(record, ',' ORDER BY row_idx) || ']' AS records
FROM tyre_json
GROUP BY ALL
