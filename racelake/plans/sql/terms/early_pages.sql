-- uses: decoded
-- The current lap pages as the earlier of two runs saw them.
SELECT * FROM decoded
WHERE good AND dataset = 'laps' AND fetched_at < TIMESTAMP '2026-01-15'
QUALIFY row_number() OVER (
    PARTITION BY series_id, season, round, page_offset ORDER BY attempt DESC, response_id DESC
) = 1
