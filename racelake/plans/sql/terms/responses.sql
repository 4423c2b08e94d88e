-- All four logs without repeated rows. A calendar has the round ''.
SELECT DISTINCT * FROM (
    SELECT 'calendar' AS dataset, '' AS round, * FROM calendar_pages
    UNION ALL BY NAME SELECT 'results' AS dataset, * FROM result_pages
    UNION ALL BY NAME SELECT 'pit_stops' AS dataset, * FROM pit_stop_pages
    UNION ALL BY NAME SELECT 'laps' AS dataset, * FROM lap_pages
)
