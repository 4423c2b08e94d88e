-- uses: fragments, timing_rows
-- What the numbered laps of each good lap page add up to.
SELECT response_id, laps, bad_numbers, timings, coalesce(time_ms, 0) AS time_ms
FROM (
    SELECT response_id, list(lap) AS laps, count(*) - count(lap) AS bad_numbers, sum(len(timing_list)) AS timings
    FROM fragments WHERE number IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT response_id, sum(time_ms) AS time_ms FROM timing_rows WHERE number IS NOT NULL GROUP BY ALL
) USING (response_id)
