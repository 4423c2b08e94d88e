-- uses: chains
SELECT series_id, season, pages, records AS races
FROM chains
WHERE dataset = 'calendar' AND state = 'finished' AND all_list_races
