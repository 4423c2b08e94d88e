-- uses: car_laps
SELECT *, (lap_time_us - median_us) / spread_us AS score
FROM (
    SELECT *, median(abs(lap_time_us - median_us)) OVER (
        PARTITION BY series_id, season, circuit_id, session_code
    ) AS spread_us
    FROM (
        SELECT series_id, season, circuit_id, session_code, driver_number, lap_number, lap_time_us,
            median(lap_time_us::DOUBLE) OVER whole AS median_us
        FROM car_laps
        WHERE clean
        WINDOW whole AS (PARTITION BY series_id, season, circuit_id, session_code)
        QUALIFY count(*) OVER whole >= 10
    )
)
WHERE spread_us > 0 AND abs(lap_time_us - median_us) > 5 * spread_us
