-- uses: readings, car_laps
WITH flagged AS (
    SELECT *, coalesce(
        lag(raining) OVER in_time AND observed_at <= lag(observed_at) OVER in_time + INTERVAL 180 SECOND, false
    ) AS continues
    FROM readings
    WHERE raining IS NOT NULL
    WINDOW in_time AS (PARTITION BY series_id, season, circuit_id, session_code ORDER BY observed_at)
), spells AS (
    SELECT series_id, season, circuit_id, session_code, started_at, max(observed_at) AS ended_at, count(*) AS readings
    FROM (
        SELECT *, max(CASE WHEN NOT continues THEN observed_at END) OVER (
            PARTITION BY series_id, season, circuit_id, session_code ORDER BY observed_at
        ) AS started_at
        FROM flagged WHERE raining
    )
    GROUP BY ALL
)
SELECT spells.*,
    count(*) FILTER (lap_start_at BETWEEN started_at AND ended_at) AS laps_started,
    count(*) FILTER (lap_start_at BETWEEN started_at AND ended_at AND compound IN ('INTERMEDIATE', 'WET'))
        AS wet_tyre_laps
FROM spells LEFT JOIN car_laps USING (series_id, season, circuit_id, session_code)
GROUP BY ALL
