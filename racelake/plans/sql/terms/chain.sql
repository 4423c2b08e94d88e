-- uses: current_pages
SELECT * FROM current_pages WHERE page_offset = 0
UNION ALL
SELECT p.*
FROM chain c
JOIN current_pages p
    ON (p.dataset, p.series_id, p.season, p.round) = (c.dataset, c.series_id, c.season, c.round)
    AND p.page_offset = c.next_offset
WHERE NOT c.is_last AND c.next_offset > c.page_offset
