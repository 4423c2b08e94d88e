-- uses: elements
SELECT * EXCLUDE (clock),
    list_reduce([p::BIGINT FOR p IN string_split(clock[:-5], ':')], lambda a, b: a * 60 + b) * 1000
        + clock[-3:]::BIGINT AS fastest_lap_ms
FROM (
    SELECT * EXCLUDE (item),
        item ->> '$.Driver.driverId' AS driver_id,
        item ->> '$.Driver.familyName' AS family_name,
        item ->> '$.Constructor.constructorId' AS constructor_id,
        item ->> '$.number' AS car_number,
        item ->> '$.status' AS status,
        item ->> '$.position' AS position_text,
        item ->> '$.points' AS points_text,
        item ->> '$.laps' AS laps_text,
        TRY_CAST(regexp_extract(item ->> '$.grid', '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS grid,
        TRY_CAST(regexp_extract(position_text, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS position,
        TRY_CAST(regexp_extract(laps_text, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS laps,
        TRY_CAST(regexp_extract(item ->> '$.Time.millis', '^ *([+-]?[0-9]{1,9}) *$', 1) AS BIGINT) AS race_ms,
        TRY_CAST(regexp_extract(points_text, '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 6)) AS points,
        nullif(regexp_extract(item ->> '$.FastestLap.Time.time', '^\d\d?(:\d\d){0,2}\.\d{3}$'), '') AS clock
    FROM elements
    WHERE dataset = 'results'
)
