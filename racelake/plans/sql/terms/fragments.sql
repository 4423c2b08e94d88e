-- uses: elements
SELECT * EXCLUDE (item),
    item ->> '$.number' AS number,
    TRY_CAST(regexp_extract(number, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS lap,
    coalesce(json_extract(item, '$.Timings[*]'), []) AS timing_list
FROM elements
WHERE dataset = 'laps'
