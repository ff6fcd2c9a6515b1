SELECT DISTINCT ON (ges_name, timestamp, river_name)
       ges_name, timestamp, river_name, water_level_m, flow_rate_m3_s, power_output_mw,
       TIMESTAMP '2025-03-20' AS inserted_at, 'dbt_clean' AS source
FROM river_flow
WHERE COLUMNS(['ges_name', 'timestamp', 'river_name']) IS NOT NULL
ORDER BY water_level_m NULLS LAST, flow_rate_m3_s NULLS LAST, power_output_mw NULLS LAST
