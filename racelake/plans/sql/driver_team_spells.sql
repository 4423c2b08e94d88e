-- uses: results, race_numbers
SELECT series_id, driver_id,
    (row_number() OVER (PARTITION BY series_id, driver_id ORDER BY min(race_no)))::INT AS spell,
    constructor_id, arg_min(season, race_no) AS first_season, arg_min(round, race_no) AS first_round,
    arg_max(season, race_no) AS last_season, arg_max(round, race_no) AS last_round, count(*) AS races
FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, driver_id ORDER BY race_no)
        - row_number() OVER (PARTITION BY series_id, driver_id, constructor_id ORDER BY race_no) AS island
    FROM results JOIN race_numbers USING (series_id, season, round)
    WHERE constructor_id IS NOT NULL
)
GROUP BY series_id, driver_id, constructor_id, island
