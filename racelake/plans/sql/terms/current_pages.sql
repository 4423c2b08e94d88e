-- uses: decoded
SELECT * FROM decoded
WHERE good
QUALIFY row_number() OVER (
    PARTITION BY dataset, series_id, season, round, page_offset ORDER BY attempt DESC, response_id DESC
) = 1
