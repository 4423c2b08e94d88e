-- uses: sessions
SELECT series_id, season, circuit_id, session_code, json_object(
    'season', season, 'grand_prix', grand_prix, 'circuit', circuit_name, 'session', session_code,
    'session_name', session_name, 'event_name', event_name, 'location', event_location, 'event_date', event_date_text
)::VARCHAR AS header
FROM sessions
