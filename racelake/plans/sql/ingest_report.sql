-- uses: calendar_report, race_page_report, blockers
SELECT dataset, r.series_id, r.season, status, if(status = 'written', NULL, coalesce(b.reason, status)) AS reason,
    count(*) AS units, sum(records)::BIGINT AS records
FROM (
    SELECT dataset, series_id, season, circuit_id, status, records FROM race_page_report
    UNION ALL SELECT 'calendar', series_id, season, circuit_id, status, races FROM calendar_report
) r
LEFT JOIN blockers b ON (b.series_id, b.season, b.circuit_id) = (r.series_id, r.season, r.circuit_id)
    AND blocked_by IN ('calendar', dataset)
GROUP BY ALL
