-- uses: worklist
SELECT *, circuit_id IN (SELECT circuit_id FROM circuits) AS known_circuit, season >= 2018 AS has_session_data
FROM worklist
