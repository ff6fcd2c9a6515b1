-- uses: ods_energy_consumption
WITH moments AS (
    SELECT device_id, timestamp, min(voltage) AS low, max(voltage) AS high, low < 200 OR high > 240 AS anomalous
    FROM ods_energy_consumption GROUP BY device_id, timestamp
), linked AS (
    SELECT *, lag(anomalous) OVER w AND timestamp <= lag(timestamp) OVER w + INTERVAL 1 HOUR AS continues
    FROM moments WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY timestamp) AS episode
    FROM linked WHERE anomalous
)
SELECT device_id, min(timestamp) AS episode_start, max(timestamp) AS episode_end, count(*) AS moments,
       min(low) AS min_voltage, max(high) AS max_voltage
FROM numbered
GROUP BY device_id, episode
