-- uses: sessions
SELECT series_id, season, circuit_id, session_code, grand_prix, circuit_name AS circuit, session_code AS session,
    session_name, event_name, event_location AS location, event_date_text AS event_date
FROM sessions
