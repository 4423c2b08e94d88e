-- uses: calendar_races
SELECT * FROM calendar_races
