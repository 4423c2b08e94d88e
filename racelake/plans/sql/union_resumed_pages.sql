-- uses: current_pages
SELECT series_id, season, round, page_offset, response_id, attempt FROM current_pages WHERE dataset = 'laps'
