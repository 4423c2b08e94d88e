-- uses: fragments, chain
SELECT series_id, season, round, lap, count(*) AS fragments,
    flatten(list(timing_list ORDER BY page_offset, slot)) AS timing_list
FROM fragments
SEMI JOIN chain USING (dataset, response_id)
WHERE lap IS NOT NULL
GROUP BY ALL
