-- uses: fragments, current_pages
SELECT series_id, season, round, count(DISTINCT lap) AS laps
FROM current_pages LEFT JOIN fragments USING (dataset, response_id, series_id, season, round)
WHERE dataset = 'laps'
GROUP BY ALL
