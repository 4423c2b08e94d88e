-- uses: lengths, fragments, current_pages
WITH found AS (
    SELECT DISTINCT series_id, season, round, lap
    FROM fragments SEMI JOIN current_pages USING (dataset, response_id)
    WHERE lap IS NOT NULL
), absent AS (
    SELECT series_id, season, round, string_agg(lap::VARCHAR, ',' ORDER BY lap) AS laps
    FROM (SELECT *, unnest(range(1, total_laps + 1)) AS lap FROM lengths)
    ANTI JOIN found USING (series_id, season, round, lap)
    GROUP BY ALL
)
SELECT series_id, season, round, total_laps, count(lap) AS found_laps,
    coalesce(absent.laps, '') AS missing,
    coalesce(string_agg(lap::VARCHAR, ',' ORDER BY lap) FILTER (lap NOT BETWEEN 1 AND total_laps), '') AS surplus,
    CASE WHEN missing <> '' THEN 'missing_laps'
        WHEN found_laps <> total_laps THEN 'count_mismatch'
        ELSE 'complete' END AS status
FROM lengths
LEFT JOIN found USING (series_id, season, round)
LEFT JOIN absent USING (series_id, season, round)
GROUP BY series_id, season, round, total_laps, absent.laps
