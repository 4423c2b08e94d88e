-- uses: race_page_report, landed
SELECT dataset, series_id, season, circuit_id,
    CASE WHEN f.status IS NULL THEN 'kept' WHEN d.object_key IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    d.records AS records_before, coalesce(f.records, d.records) AS records_after
FROM (SELECT * FROM race_page_report WHERE status = 'written') f
FULL JOIN (SELECT * FROM landed WHERE dataset IN ('results', 'pit_stops')) d
    USING (dataset, series_id, season, circuit_id)
