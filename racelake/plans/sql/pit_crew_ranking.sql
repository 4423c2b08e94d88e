-- uses: stops, results
SELECT *, (rank() OVER (PARTITION BY series_id, season ORDER BY median_excess_ms))::INT AS place
FROM (
    SELECT series_id, season, constructor_id, count(*) AS stops, min(duration_ms) AS best_ms,
        median(duration_ms::DOUBLE) AS median_ms, median(duration_ms - usual_ms) AS median_excess_ms
    FROM stops
    JOIN (SELECT series_id, season, round, median(duration_ms::DOUBLE) AS usual_ms FROM stops GROUP BY ALL)
        USING (series_id, season, round)
    JOIN results USING (series_id, season, round, driver_id)
    WHERE duration_ms IS NOT NULL AND constructor_id IS NOT NULL
    GROUP BY ALL
)
