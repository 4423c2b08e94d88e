-- uses: car_laps
SELECT circuit_id, (row_number() OVER falling)::INT AS record_no, set_at, series_id, driver_number, lap_time_us,
    lag(lap_time_us) OVER falling - lap_time_us AS gain_us, lead(set_at) OVER falling AS held_until
FROM (
    SELECT *, lap_start_at + to_microseconds(lap_time_us) AS set_at
    FROM car_laps
    WHERE lap_time_us > 0 AND lap_start_at IS NOT NULL
    QUALIFY coalesce(lap_time_us < min(lap_time_us) OVER (
        PARTITION BY circuit_id ORDER BY set_at, lap_time_us, series_id, season, session_code, row_idx
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
WINDOW falling AS (PARTITION BY circuit_id ORDER BY lap_time_us DESC)
