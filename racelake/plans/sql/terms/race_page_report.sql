-- uses: worklist, calendars, unit_rounds, chains
SELECT dataset, series_id, season, circuit_id,
    CASE WHEN k.pages IS NULL THEN 'no_calendar'
        WHEN round IS NULL THEN 'no_round'
        WHEN c.state IS DISTINCT FROM 'finished' THEN 'fetch_failed'
        WHEN coalesce(json_array_length(c.first_races), 0) = 0 THEN 'no_race'
        ELSE 'written' END AS status,
    round,
    CASE WHEN status = 'written' THEN c.pages END AS pages,
    CASE WHEN status = 'written' THEN c.records END AS records,
    CASE WHEN status = 'written' THEN c.first_races ->> '$[0].raceName' END AS race_name
FROM (SELECT *, unnest(['results', 'pit_stops']) AS dataset FROM worklist)
LEFT JOIN calendars k USING (series_id, season)
LEFT JOIN unit_rounds USING (series_id, season, circuit_id)
LEFT JOIN chains c USING (dataset, series_id, season, round)
