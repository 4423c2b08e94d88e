-- uses: chain
SELECT dataset, series_id, season, round,
    CASE WHEN bool_or(is_last) THEN 'finished'
        WHEN bool_or(next_offset <= page_offset) THEN 'stalled'
        ELSE 'waiting' END AS state,
    count(*) AS pages,
    arg_max(next_offset, page_offset) AS next_offset,
    bool_and(races IS NOT NULL) AS all_list_races,
    first(races ORDER BY page_offset) AS first_races,
    sum(coalesce(json_array_length(children), 0))::BIGINT AS records
FROM chain
GROUP BY ALL
