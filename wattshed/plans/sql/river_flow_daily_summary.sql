-- uses: dds_river_flow_clean
SELECT timestamp::DATE AS date, ges_name, river_name, count(*) AS record_count,
       avg(COLUMNS('^(water_level|flow_rate|power_output)_')) AS "avg_\1",
       max(water_level_m) AS max_water_level, min(water_level_m) AS min_water_level,
       TIMESTAMP '2025-03-20' AS calculated_at
FROM dds_river_flow_clean
WHERE timestamp >= '2020-01-01'
GROUP BY ALL
