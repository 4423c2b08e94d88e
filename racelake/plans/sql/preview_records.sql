-- uses: tyre_json
SELECT series_id, season, circuit_id, session_code, record_index::INT AS record_index, record
FROM tyre_json
WHERE record_index < 10
