-- uses: worklist, calendars, unit_races
SELECT series_id, season, circuit_id, CASE WHEN pages IS NULL THEN 'failed' ELSE 'written' END AS status,
    pages, races, round, race_name, race_date
FROM worklist
LEFT JOIN calendars USING (series_id, season)
LEFT JOIN unit_races USING (series_id, season, circuit_id)
