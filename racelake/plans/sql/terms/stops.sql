-- uses: elements, current_pages
SELECT * EXCLUDE (clock),
    list_reduce([p::BIGINT FOR p IN string_split(clock[:-5], ':')], lambda a, b: a * 60 + b) * 1000
        + clock[-3:]::BIGINT AS duration_ms
FROM (
    SELECT * EXCLUDE (item),
        item ->> '$.driverId' AS driver_id,
        TRY_CAST(regexp_extract(item ->> '$.stop', '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS stop_no,
        TRY_CAST(regexp_extract(item ->> '$.lap', '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS lap,
        item ->> '$.time' AS time_of_day,
        nullif(regexp_extract(item ->> '$.duration', '^\d\d?(:\d\d){0,2}\.\d{3}$'), '') AS clock
    FROM elements
    SEMI JOIN current_pages USING (dataset, response_id)
    WHERE dataset = 'pit_stops'
)
WHERE driver_id IS NOT NULL AND stop_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, season, round, driver_id, stop_no ORDER BY page_offset DESC, slot DESC
) = 1
