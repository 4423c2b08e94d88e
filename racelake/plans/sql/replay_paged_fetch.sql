-- uses: replayed
SELECT dataset, series_id, season, CASE WHEN dataset <> 'calendar' THEN round END AS round,
    step, page_offset, response_id, outcome
FROM replayed
WHERE step > 0
