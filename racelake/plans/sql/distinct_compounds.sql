-- uses: tyre_rows
SELECT series_id, season, circuit_id, session_code,
    coalesce(string_agg(DISTINCT compound, '|' ORDER BY compound), '') AS compounds
FROM tyre_rows
GROUP BY ALL
