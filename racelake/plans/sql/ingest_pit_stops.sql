-- uses: race_page_report
SELECT * EXCLUDE (dataset) FROM race_page_report WHERE dataset = 'pit_stops'
