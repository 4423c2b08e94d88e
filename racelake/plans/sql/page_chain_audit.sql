-- uses: chain, current_pages
SELECT dataset, series_id, season, round, chain_pages, all_pages - chain_pages AS stray_pages,
    declared_total, total_changed, records, first_page_records,
    CASE WHEN NOT finished THEN 'unfinished'
        WHEN records < declared_total THEN 'short'
        WHEN records > declared_total THEN 'excess'
        ELSE 'ok' END AS verdict
FROM (
    SELECT dataset, series_id, season, round, count(*) AS chain_pages, bool_or(is_last) AS finished,
        arg_min(total, page_offset) AS declared_total, count(DISTINCT total) > 1 AS total_changed,
        sum(held)::BIGINT AS records, arg_min(held, page_offset) AS first_page_records
    FROM (
        SELECT *, coalesce(CASE WHEN dataset = 'laps'
            THEN len(json_extract(children, '$[*].Timings[*]'))
            ELSE len(json_extract(children, '$[*]')) END, 0) AS held
        FROM chain WHERE dataset <> 'calendar'
    )
    GROUP BY ALL
)
JOIN (
    SELECT dataset, series_id, season, round, count(*) AS all_pages FROM current_pages GROUP BY ALL
) USING (dataset, series_id, season, round)
