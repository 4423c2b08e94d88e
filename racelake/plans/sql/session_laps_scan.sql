-- uses: worklist
SELECT DISTINCT * FROM session_laps SEMI JOIN worklist USING (series_id, season, circuit_id)
WHERE session_code = 'R' AND season >= 2018
