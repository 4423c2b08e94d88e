-- uses: calendar_races
SELECT *, count(*) OVER unit AS meetings
FROM calendar_races
WHERE circuit_id IS NOT NULL
WINDOW unit AS (PARTITION BY series_id, season, circuit_id)
QUALIFY race_index = min(race_index) OVER unit
