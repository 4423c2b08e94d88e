SELECT series_id, season, circuit_id, session_code,
    CASE WHEN event_location = locality THEN 'exact'
        WHEN lower(trim(event_location, ' ')) = lower(trim(locality, ' ')) THEN 'loose'
        WHEN other IS NOT NULL THEN 'other_circuit'
        WHEN event_location IS NULL OR locality IS NULL THEN 'unknown'
        ELSE 'mismatch' END AS verdict,
    CASE WHEN verdict IN ('exact', 'loose') THEN circuit_id ELSE other END AS located_circuit_id
FROM (
    SELECT DISTINCT m.*, (
        SELECT min(c.circuit_id) FROM circuits c
        WHERE c.circuit_id <> m.circuit_id AND lower(trim(c.locality, ' ')) = lower(trim(m.event_location, ' '))
    ) AS other
    FROM session_meta m
)
LEFT JOIN circuits USING (circuit_id)
