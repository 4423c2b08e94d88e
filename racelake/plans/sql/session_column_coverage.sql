WITH counted AS (
    SELECT series_id, season, circuit_id, session_code, count(*) AS lap_rows,
        count(*) FILTER (lap_number IS NULL OR isnan(lap_number)) AS dropped_rows,
        concat_ws(',',
            CASE WHEN count(driver) = 0 THEN 'driver' END,
            CASE WHEN count(driver_number) = 0 THEN 'driver_number' END,
            CASE WHEN count(*) FILTER (NOT isnan(lap_number)) = 0 THEN 'lap_number' END,
            CASE WHEN count(*) FILTER (NOT isnan(stint)) = 0 THEN 'stint' END,
            CASE WHEN count(compound) = 0 THEN 'compound' END,
            CASE WHEN count(*) FILTER (NOT isnan(tyre_life)) = 0 THEN 'tyre_life' END,
            CASE WHEN count(fresh_tyre) = 0 THEN 'fresh_tyre' END) AS empty_columns
    FROM (SELECT DISTINCT * FROM session_laps)
    GROUP BY ALL
), retimed AS (
    SELECT series_id, season, circuit_id, session_code, count(*) AS retimed_laps
    FROM (
        SELECT series_id, season, circuit_id, session_code, driver_number, lap_number
        FROM session_laps
        WHERE driver_number IS NOT NULL AND NOT isnan(lap_number)
        GROUP BY ALL HAVING count(DISTINCT row_idx) > 1
    )
    GROUP BY ALL
)
SELECT series_id, season, circuit_id, session_code, grand_prix IS NOT NULL AS has_meta,
    coalesce(lap_rows, 0) AS lap_rows, coalesce(dropped_rows, 0) AS dropped_rows,
    coalesce(retimed_laps, 0) AS retimed_laps,
    coalesce(empty_columns, 'driver,driver_number,lap_number,stint,compound,tyre_life,fresh_tyre') AS empty_columns
FROM counted
LEFT JOIN retimed USING (series_id, season, circuit_id, session_code)
FULL JOIN (SELECT DISTINCT * FROM session_meta) USING (series_id, season, circuit_id, session_code)
