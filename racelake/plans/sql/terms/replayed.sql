-- uses: first_answers
-- Step 0 stands for the start of a download and is no request.
SELECT DISTINCT dataset, series_id, season, round,
    0 AS step, NULL::INT AS page_offset, NULL::BIGINT AS response_id, 'more' AS outcome, 0 AS next_offset
FROM first_answers
UNION ALL
SELECT r.dataset, r.series_id, r.season, r.round,
    r.step + 1, r.next_offset, a.response_id, coalesce(a.outcome, 'no_answer'), a.next_offset
FROM replayed r
LEFT JOIN first_answers a
    ON (a.dataset, a.series_id, a.season, a.round) = (r.dataset, r.series_id, r.season, r.round)
    AND a.page_offset = r.next_offset
WHERE r.outcome = 'more'
