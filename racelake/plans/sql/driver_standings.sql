-- uses: results, race_numbers
SELECT series_id, season, round, driver_id, total::DOUBLE AS points, wins,
    (rank() OVER (PARTITION BY series_id, season, round ORDER BY total DESC, wins DESC))::INT AS place
FROM (
    SELECT t.series_id, t.season, t.round, r.driver_id,
        coalesce(sum(r.points), 0) AS total, count(*) FILTER (r.position = 1) AS wins
    FROM race_numbers t
    JOIN (SELECT * FROM results JOIN race_numbers USING (series_id, season, round)) r
        ON r.series_id = t.series_id AND r.season = t.season AND r.race_no <= t.race_no
    GROUP BY ALL
)
