SELECT series_id, season, circuit_id, session_code, row_idx,
    row_number() OVER (PARTITION BY series_id, season, circuit_id, session_code ORDER BY row_idx) - 1 AS record_index,
    driver, driver_number, lap_number, if(isnan(stint), NULL, stint) AS stint, compound,
    if(isnan(tyre_life), NULL, tyre_life) AS tyre_life, fresh_tyre
FROM (SELECT DISTINCT * FROM session_laps WHERE NOT isnan(lap_number))
