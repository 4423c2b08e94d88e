-- uses: landed
SELECT dataset, series_id, season, count(doc) AS moved, count(*) - count(doc) AS quarantined,
    coalesce(sum(
        CASE WHEN dataset = 'laps' THEN len(json_extract(doc, '$.Laps[*].Timings[*]')) ELSE records END
    ), 0)::BIGINT AS records
FROM landed
GROUP BY ALL
