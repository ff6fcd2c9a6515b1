SELECT DISTINCT ON (weather_id) * EXCLUDE (received_at), if(received_at < '2025-01-01', 1, 2) AS load_run
FROM raw_weather
WHERE weather_id IS NOT NULL
ORDER BY received_at, location_id, timestamp, temperature_c, humidity_percent, wind_speed_mps, precipitation_mm
