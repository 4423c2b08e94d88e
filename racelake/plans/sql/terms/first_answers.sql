-- uses: decoded
SELECT dataset, series_id, season, round, page_offset, response_id, http_status, next_offset,
    CASE WHEN http_status = 429 THEN 'rate_limited'
        WHEN NOT good THEN 'failed'
        WHEN is_last THEN 'done'
        WHEN next_offset <= page_offset THEN 'stalled'
        ELSE 'more' END AS outcome
FROM decoded
QUALIFY row_number() OVER (
    PARTITION BY dataset, series_id, season, round, page_offset ORDER BY attempt, response_id
) = 1
