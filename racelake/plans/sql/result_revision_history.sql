-- uses: result_rows
WITH sightings AS (
    SELECT *, [position_text, points_text, status] AS texts
    FROM result_rows
    WHERE driver_id IS NOT NULL
    QUALIFY slot = max(slot) OVER (PARTITION BY response_id, driver_id)
), changes AS (
    SELECT * FROM sightings
    QUALIFY texts IS DISTINCT FROM
        lag(texts) OVER (PARTITION BY series_id, season, round, driver_id ORDER BY fetched_at, response_id)
)
SELECT series_id, season, round, driver_id, (row_number() OVER in_time)::INT AS version,
    position_text AS position, points_text AS points, status,
    fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY series_id, season, round, driver_id ORDER BY fetched_at, response_id)
