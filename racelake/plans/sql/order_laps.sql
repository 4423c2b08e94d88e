-- uses: fragments, current_pages, chain
SELECT series_id, season, round, coalesce(arrived, '') AS arrived, coalesce(ordered, '') AS ordered
FROM (SELECT DISTINCT series_id, season, round FROM current_pages WHERE dataset = 'laps')
LEFT JOIN (
    SELECT series_id, season, round, string_agg(coalesce(number, '?'), ',' ORDER BY page_offset, slot) AS arrived,
        array_to_string(list_sort(list_distinct(list(lap))), ',') AS ordered
    FROM fragments SEMI JOIN chain USING (dataset, response_id)
    GROUP BY ALL
) USING (series_id, season, round)
