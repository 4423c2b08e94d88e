-- uses: early_pages
SELECT * FROM early_pages WHERE page_offset = 0
UNION ALL
SELECT p.*
FROM early_chain c
JOIN early_pages p
    ON (p.series_id, p.season, p.round) = (c.series_id, c.season, c.round) AND p.page_offset = c.next_offset
WHERE NOT c.is_last AND c.next_offset > c.page_offset
