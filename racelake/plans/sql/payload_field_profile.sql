-- uses: elements, timing_rows, current_pages
SELECT dataset, season, field, elements, count(*) AS filled, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
FROM (
    SELECT *, CASE json_type(value)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' END AS kind
    FROM (
        SELECT dataset, season, elements, unnest(json_keys(item)) AS field, unnest(json_extract(item, '$.*')) AS value
        FROM (
            SELECT *, count(*) OVER (PARTITION BY dataset, season) AS elements
            FROM (
                SELECT dataset, response_id, season, item FROM elements WHERE dataset <> 'laps'
                UNION ALL SELECT dataset, response_id, season, timing FROM timing_rows
            )
            SEMI JOIN current_pages USING (dataset, response_id)
        )
    )
)
WHERE kind IS NOT NULL
GROUP BY ALL
