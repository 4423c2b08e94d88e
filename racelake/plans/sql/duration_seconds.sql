SELECT series_id, season, circuit_id, session_code,
    (epoch_us(max(observed_at)) - epoch_us(min(observed_at))) / 1e6 AS feed_s
FROM session_weather
GROUP BY ALL
