-- uses: results, chains, timings
SELECT series_id, season, round, driver_id, laps AS expected_laps, len(timed) AS timed_laps,
    len(absent) AS missing_laps, list_min(absent)::INT AS first_missing,
    len([n FOR n IN timed IF n NOT BETWEEN 1 AND laps]) AS surplus_laps
FROM (
    SELECT *, [n FOR n IN range(1, laps + 1) IF NOT list_contains(timed, n)] AS absent
    FROM (
        SELECT series_id, season, round, driver_id, laps, coalesce(list(lap) FILTER (lap IS NOT NULL), []) AS timed
        FROM results
        SEMI JOIN (SELECT * FROM chains WHERE dataset = 'laps' AND state = 'finished') USING (series_id, season, round)
        LEFT JOIN timings USING (series_id, season, round, driver_id)
        WHERE laps IS NOT NULL
        GROUP BY ALL
    )
)
WHERE list_sort(timed) <> range(1, laps + 1)
