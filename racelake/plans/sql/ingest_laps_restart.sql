-- uses: worklist, unit_rounds, lengths, early_chain, lap_page_figures, assembled
WITH first_run AS (
    SELECT series_id, season, round,
        bool_or(is_last) AND coalesce(sum(bad_numbers), 0) = 0 AS usable,
        CASE WHEN bool_or(is_last OR next_offset <= page_offset) THEN 0
            ELSE arg_max(next_offset, page_offset) END AS waited_at,
        list_sort(list_distinct(flatten(list(coalesce(laps, []))))) AS laps,
        coalesce(sum(timings), 0)::BIGINT AS timings,
        coalesce(sum(time_ms), 0)::BIGINT AS time_ms
    FROM early_chain LEFT JOIN lap_page_figures USING (response_id)
    GROUP BY ALL
)
SELECT series_id, season, circuit_id,
    CASE WHEN f.usable AND f.laps = range(1, n.total_laps + 1) THEN 1 WHEN a.verdict = 'complete' THEN 2 END AS run,
    CASE WHEN run = 2 THEN coalesce(f.waited_at, 0) END AS resumed_at,
    n.total_laps,
    CASE WHEN run = 1 THEN f.timings ELSE a.timings END AS timings,
    CASE WHEN run = 1 THEN f.time_ms ELSE a.time_ms END AS time_ms
FROM worklist
JOIN unit_rounds USING (series_id, season, circuit_id)
JOIN lengths n USING (series_id, season, round)
LEFT JOIN first_run f USING (series_id, season, round)
LEFT JOIN assembled a USING (series_id, season, round)
WHERE run IS NOT NULL
