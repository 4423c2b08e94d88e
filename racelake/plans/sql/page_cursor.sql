-- uses: current_pages
SELECT series_id, season, round, page_offset, total, next_offset::BIGINT AS next_offset, is_last
FROM current_pages
WHERE dataset = 'laps'
