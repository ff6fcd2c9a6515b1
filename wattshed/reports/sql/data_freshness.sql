WITH sent AS (
    SELECT 'energy_consumption_raw' AS table_name, device_id, NULL AS source_name, timestamp, received_at
    FROM energy_consumption_raw
    UNION ALL SELECT 'river_flow', NULL, ges_name, timestamp, received_at FROM river_flow
    UNION ALL SELECT 'market_data', NULL, trading_zone, timestamp, received_at FROM market_data
)
SELECT table_name, device_id, source_name, count(*) AS row_count, max(timestamp) AS last_timestamp,
       (epoch_us(TIMESTAMP '2025-03-20') - epoch_us(last_timestamp)) // 1000000 AS age_seconds,
       floor(max(epoch_us(received_at) - epoch_us(timestamp)) * 0.000001)::BIGINT AS max_delay_seconds,
       age_seconds > 86400 AS is_stale
FROM sent
WHERE timestamp <= '2025-03-20' AND (device_id IS NOT NULL OR source_name IS NOT NULL)
GROUP BY table_name, device_id, source_name
