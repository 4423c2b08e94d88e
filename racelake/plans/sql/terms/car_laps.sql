SELECT * REPLACE (
        lap_number::INT AS lap_number,
        if(isnan(stint), NULL, stint)::INT AS stint,
        if(isnan(tyre_life), NULL, tyre_life)::INT AS tyre_life
    ),
    coalesce(lap_number > 1 AND lap_time_us > 0 AND track_status = '1'
        AND pit_in_us IS NULL AND pit_out_us IS NULL, false) AS clean
FROM (
    SELECT * FROM session_laps
    WHERE driver_number IS NOT NULL AND NOT isnan(lap_number)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, season, circuit_id, session_code, driver_number, lap_number ORDER BY row_idx DESC
    ) = 1
)
