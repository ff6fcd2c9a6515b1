SELECT device_id, lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS gap_start,
       timestamp AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM energy_consumption_raw
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY gap_end > gap_start + INTERVAL 1 HOUR
