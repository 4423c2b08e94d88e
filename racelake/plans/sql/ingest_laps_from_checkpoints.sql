-- uses: checkpoints, landed, unit_rounds, lengths, resumed_chain, lap_page_figures
WITH saved AS (
    SELECT series_id, season, circuit_id, consistent AS adopted,
        CASE WHEN consistent THEN next_offset ELSE 0 END AS start_offset,
        CASE WHEN consistent THEN coalesce(laps, []) ELSE [] END AS laps
    FROM checkpoints
), fetched AS (
    SELECT series_id, season, unit_circuit AS circuit_id, bool_or(is_last) AS finished,
        flatten(list(coalesce(laps, []))) AS laps,
        coalesce(sum(bad_numbers), 0) AS bad_numbers,
        coalesce(sum(timings), 0)::BIGINT AS timings
    FROM resumed_chain LEFT JOIN lap_page_figures USING (response_id)
    GROUP BY ALL
)
SELECT series_id, season, circuit_id, adopted, start_offset,
    CASE WHEN d.object_key IS NOT NULL THEN 'already_landed'
        WHEN round IS NULL THEN 'no_round'
        WHEN total_laps IS NULL THEN 'no_length'
        WHEN f.finished IS NOT TRUE THEN 'interrupted'
        WHEN f.bad_numbers > 0 OR list_count(s.laps) < len(s.laps) THEN 'invalid'
        WHEN list_sort(list_distinct(s.laps || f.laps)) <> range(1, total_laps + 1) THEN 'invalid'
        ELSE 'written' END AS status,
    CASE WHEN status = 'written' THEN start_offset + f.timings END AS timings
FROM saved s
LEFT JOIN (SELECT * FROM landed WHERE dataset = 'laps') d USING (series_id, season, circuit_id)
LEFT JOIN unit_rounds USING (series_id, season, circuit_id)
LEFT JOIN lengths USING (series_id, season, round)
LEFT JOIN fetched f USING (series_id, season, circuit_id)
