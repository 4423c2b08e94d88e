-- uses: worklist, sessions, tyre_rows
SELECT series_id, season, circuit_id, grand_prix IS NOT NULL AS has_session, event_name,
    event_date_text AS event_date, count(row_idx) AS lap_records
FROM (SELECT *, 'R' AS session_code FROM worklist WHERE season >= 2018)
LEFT JOIN sessions USING (series_id, season, circuit_id, session_code)
LEFT JOIN tyre_rows USING (series_id, season, circuit_id, session_code)
GROUP BY ALL
