-- uses: assembled
SELECT series_id, season, round,
    CASE WHEN state IS DISTINCT FROM 'finished' THEN 'waiting'
        WHEN total_laps IS NULL THEN 'no_length'
        WHEN verdict <> 'complete' THEN 'invalid'
        ELSE 'published' END AS status,
    coalesce(pages, 0) AS pages,
    CASE WHEN status = 'published' THEN timings END AS timings,
    CASE WHEN status = 'published' THEN time_ms END AS time_ms
FROM (SELECT DISTINCT series_id, season, round FROM lap_pages)
LEFT JOIN assembled USING (series_id, season, round)
