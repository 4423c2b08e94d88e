-- uses: car_laps
WITH known AS (
    SELECT *, tyre_life - lap_number AS age_offset,
        CASE WHEN upper(trim(compound, ' ')) IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
            THEN upper(trim(compound, ' ')) END AS own
    FROM car_laps
), neighbours AS (
    SELECT *,
        CASE WHEN stint IS NOT NULL THEN
            coalesce(lag(own IGNORE NULLS) OVER run, lead(own IGNORE NULLS) OVER run) END AS near_compound,
        CASE WHEN stint IS NOT NULL THEN
            coalesce(lag(age_offset IGNORE NULLS) OVER run, lead(age_offset IGNORE NULLS) OVER run) END AS near_offset
    FROM known
    WINDOW run AS (PARTITION BY series_id, season, circuit_id, session_code, driver_number, stint ORDER BY lap_number)
)
SELECT series_id, season, circuit_id, session_code, driver_number, lap_number,
    coalesce(own, near_compound) AS compound, coalesce(tyre_life, near_offset + lap_number) AS tyre_life,
    own IS NULL AND near_compound IS NOT NULL AS compound_filled,
    age_offset IS NULL AND near_offset IS NOT NULL AS life_filled
FROM neighbours
