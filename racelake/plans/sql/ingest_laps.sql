-- uses: laps_report
SELECT * FROM laps_report
