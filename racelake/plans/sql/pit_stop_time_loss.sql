-- uses: car_laps
WITH laps AS (
    SELECT *, lap_time_us - median(lap_time_us) FILTER (pit_in_us IS NULL AND pit_out_us IS NULL)
        OVER (PARTITION BY series_id, season, circuit_id, lap_number) AS lost_us
    FROM car_laps WHERE session_code = 'R' AND lap_number > 1 AND lap_time_us > 0
)
SELECT circuit_id, if(a.track_status = '1' AND b.track_status = '1', 'clear', 'not_clear') AS track, count(*) AS stops,
    median(a.lost_us + b.lost_us) / 1e6 AS median_loss_s, avg(a.lost_us + b.lost_us) / 1e6 AS mean_loss_s
FROM laps a JOIN laps b USING (series_id, season, circuit_id, driver_number)
WHERE b.lap_number = a.lap_number + 1 AND a.lost_us + b.lost_us IS NOT NULL
    AND a.pit_in_us IS NOT NULL AND a.pit_out_us IS NULL AND a.track_status IS NOT NULL
    AND b.pit_out_us IS NOT NULL AND b.pit_in_us IS NULL AND b.track_status IS NOT NULL
GROUP BY ALL
