SELECT m.*, circuit_name,
    replace(strftime(event_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS event_date_text
FROM (SELECT DISTINCT * FROM session_meta) m
LEFT JOIN circuits USING (circuit_id)
