-- uses: weather_rows
SELECT series_id, season, circuit_id, session_code, count(*) AS samples, count(air_temp) AS air_temp,
    count(track_temp) AS track_temp, count(humidity) AS humidity, count(wind_speed) AS wind_speed
FROM weather_rows
GROUP BY ALL
