SELECT timestamp::DATE AS date, ges_name, count(*) AS record_count, count(water_level_m) AS level_count,
       coalesce(sum(water_level_m), 0) AS level_sum, avg(water_level_m) AS avg_water_level
FROM river_flow
WHERE ges_name IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
