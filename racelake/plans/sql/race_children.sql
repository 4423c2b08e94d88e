-- uses: elements, current_pages
SELECT series_id, season, round, page_offset, (slot - 1)::INT AS slot, item ->> '$' AS record
FROM elements SEMI JOIN current_pages USING (dataset, response_id)
WHERE dataset = 'pit_stops'
