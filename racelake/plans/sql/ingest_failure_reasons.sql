-- uses: joint_report, blockers, unit_rounds, assembled
SELECT r.dataset, r.series_id, r.season, r.circuit_id, status, blocked_by, page_offset,
    coalesce(reason, status) AS reason, http_status, error,
    CASE status
        WHEN 'missing_laps' THEN array_to_string([n FOR n IN range(1, total_laps + 1) IF NOT n IN laps], ',')
        WHEN 'count_mismatch' THEN array_to_string([n FOR n IN laps IF n < 1 OR n > total_laps], ',')
    END AS lap_numbers
FROM joint_report r
LEFT JOIN unit_rounds USING (series_id, season, circuit_id)
LEFT JOIN assembled USING (series_id, season, round)
LEFT JOIN blockers b ON (b.series_id, b.season, b.circuit_id) = (r.series_id, r.season, r.circuit_id)
    AND r.dataset NOT IN ('weather', 'tyres')
    AND blocked_by IN ('calendar', if(r.dataset = 'laps', 'results', ''), if(status = 'no_length', '', r.dataset))
WHERE status NOT IN ('written', 'already_landed')
QUALIFY row_number() OVER (
    PARTITION BY r.dataset, r.series_id, r.season, r.circuit_id ORDER BY blocked_by = 'laps'
) = 1
