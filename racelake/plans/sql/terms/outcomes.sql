-- uses: decoded
SELECT dataset, response_id,
    CASE WHEN http_status = 429 THEN 'rate_limited'
        WHEN error IS NOT NULL OR http_status IS NULL THEN 'transport_error'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN malformed THEN 'malformed'
        WHEN races IS NULL THEN 'no_envelope'
        WHEN json_array_length(races) = 0 THEN 'no_race'
        ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(children), 0)::BIGINT END AS records
FROM decoded
