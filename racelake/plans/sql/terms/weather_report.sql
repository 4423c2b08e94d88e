-- uses: worklist, sessions, weather_rows
SELECT series_id, season, circuit_id,
    CASE WHEN s.session_code IS NULL THEN 'no_session'
        WHEN d.weather_records IS NULL THEN 'no_weather'
        ELSE 'written' END AS status,
    d.* EXCLUDE (series_id, season, circuit_id)
FROM worklist
LEFT JOIN (SELECT * FROM sessions WHERE session_code = 'R') s USING (series_id, season, circuit_id)
LEFT JOIN (
    SELECT series_id, season, circuit_id, grand_prix, circuit_name AS circuit, session_name, event_name,
        event_location AS location, event_date_text AS event_date, count(*) AS weather_records,
        first(observed_at ORDER BY row_idx) AS first_observed_at, last(elapsed ORDER BY row_idx) AS last_elapsed
    FROM sessions JOIN weather_rows USING (series_id, season, circuit_id, session_code)
    WHERE session_code = 'R'
    GROUP BY ALL
) d USING (series_id, season, circuit_id)
WHERE season >= 2018
