SELECT series_id, season, circuit_id, session_code,
    replace(strftime(min(lap_start_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS first_lap_at,
    replace(strftime(max(lap_start_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_lap_at
FROM session_laps
GROUP BY ALL
