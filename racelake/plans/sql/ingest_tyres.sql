-- uses: tyres_report
SELECT * FROM tyres_report
