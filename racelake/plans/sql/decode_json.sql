-- uses: decoded
SELECT response_id, doc IS NOT NULL AS well_formed,
    paging_text[1] AS total_text, paging_text[2] AS offset_text, paging_text[3] AS limit_text
FROM decoded
WHERE dataset = 'laps'
