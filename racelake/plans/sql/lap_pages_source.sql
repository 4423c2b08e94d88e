-- uses: watched_fetches
SELECT * EXCLUDE (dataset) FROM watched_fetches WHERE dataset = 'laps'
