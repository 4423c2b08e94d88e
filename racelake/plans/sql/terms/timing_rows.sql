-- uses: fragments
SELECT *,
    timing ->> '$.driverId' AS driver_id,
    timing ->> '$.position' AS position_text,
    timing ->> '$.time' AS time_text,
    TRY_CAST(regexp_extract(position_text, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS position,
    nullif(regexp_extract(time_text, '^\d\d?(:\d\d){0,2}\.\d{3}$'), '') AS clock,
    list_reduce([p::BIGINT FOR p IN string_split(clock[:-5], ':')], lambda a, b: a * 60 + b) * 1000
        + clock[-3:]::BIGINT AS time_ms
FROM (
    SELECT * EXCLUDE (timing_list), unnest(timing_list) AS timing, generate_subscripts(timing_list, 1) AS timing_slot
    FROM fragments
)
