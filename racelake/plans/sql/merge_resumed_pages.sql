-- uses: current_pages, early_pages
SELECT series_id, season, round, page_offset, c.response_id, c.attempt, c.next_offset, c.is_last,
    CASE WHEN e.response_id IS NULL THEN 'inserted'
        WHEN e.response_id = c.response_id THEN 'kept'
        ELSE 'replaced' END AS action
FROM current_pages c
LEFT JOIN early_pages e USING (dataset, series_id, season, round, page_offset)
WHERE dataset = 'laps'
