-- uses: calendar_races
SELECT series_id, season, race_index,
    TRY_CAST(regexp_extract(round, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS round_no,
    race_name, circuit_id, circuit_name, locality, country, day AS race_date,
    day + TRY_CAST(regexp_extract(race_time, '^(([01]\d|2[0-3]):[0-5]\d:[0-5]\d)Z$', 1) AS TIME) AS start_at
FROM (SELECT *, TRY_CAST(regexp_extract(race_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day FROM calendar_races)
