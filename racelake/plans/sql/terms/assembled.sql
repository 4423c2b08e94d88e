-- uses: chain, chains, lap_page_figures, lengths
SELECT *,
    CASE WHEN state <> 'finished' OR total_laps IS NULL THEN NULL
        WHEN bad_numbers > 0 THEN 'bad_lap'
        WHEN NOT list_has_all(laps, range(1, total_laps + 1)) THEN 'missing_laps'
        WHEN laps <> range(1, total_laps + 1) THEN 'count_mismatch'
        ELSE 'complete' END AS verdict
FROM (
    SELECT dataset, series_id, season, round,
        list_sort(list_distinct(flatten(list(coalesce(laps, []))))) AS laps,
        coalesce(sum(bad_numbers), 0) AS bad_numbers,
        coalesce(sum(timings), 0)::BIGINT AS timings,
        coalesce(sum(time_ms), 0)::BIGINT AS time_ms
    FROM chain LEFT JOIN lap_page_figures USING (response_id)
    WHERE dataset = 'laps'
    GROUP BY ALL
)
JOIN chains USING (dataset, series_id, season, round)
LEFT JOIN lengths USING (series_id, season, round)
