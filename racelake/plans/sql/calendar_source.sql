-- uses: watched_fetches
SELECT * EXCLUDE (dataset, round) FROM watched_fetches WHERE dataset = 'calendar'
