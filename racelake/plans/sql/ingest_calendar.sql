-- uses: calendar_report
SELECT * FROM calendar_report
