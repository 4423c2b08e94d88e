SELECT series_id, season, circuit_id, session_code,
    time_bucket(INTERVAL 5 MINUTE, observed_at) - to_minutes(back) AS window_start,
    count(*) AS samples, count(*) FILTER (raining) AS rain_samples,
    avg(track_temp) FILTER (isfinite(track_temp)) AS mean_track_temp,
    max(wind_speed) FILTER (isfinite(wind_speed)) AS max_wind_speed
FROM (SELECT *, unnest([0, 5]) AS back FROM (SELECT DISTINCT * FROM session_weather WHERE observed_at IS NOT NULL))
GROUP BY ALL
