SELECT ges_name, timestamp, river_name, water_level_m, flow_rate_m3_s, power_output_mw,
       TIMESTAMP '2025-03-20' AS loaded_at
FROM river_flow
WHERE timestamp >= '2020-01-01'
