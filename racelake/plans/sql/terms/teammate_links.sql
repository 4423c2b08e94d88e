-- uses: results
SELECT DISTINCT a.driver_id, b.driver_id AS mate
FROM results a
JOIN results b USING (series_id, season, round, constructor_id)
WHERE a.driver_id <> b.driver_id
