-- uses: ods_energy_consumption, weather_insert_absent
WITH days AS (
    SELECT location_id, timestamp::DATE AS date, count(*) AS readings, sum(energy_kwh) AS total_energy_kwh
    FROM ods_energy_consumption GROUP BY ALL
)
SELECT d.*, count(weather_id) AS observations,
       avg(temperature_c) FILTER (temperature_c BETWEEN -50 AND 60) AS avg_temperature_c,
       max(wind_speed_mps) AS max_wind_speed_mps, sum(precipitation_mm) AS precipitation_mm
FROM days d LEFT JOIN weather_insert_absent w ON w.location_id = d.location_id AND w.timestamp::DATE = d.date
GROUP BY ALL
