-- uses: river_flow_stream_ingest
WITH clean AS (
    SELECT DISTINCT ON (ges_name, timestamp, river_name)
           *, count(*) OVER (PARTITION BY ges_name, timestamp, river_name) AS copies
    FROM (FROM river_flow UNION ALL BY NAME FROM river_flow_stream_ingest)
    WHERE ges_name IS NOT NULL AND river_name IS NOT NULL AND timestamp >= '2020-01-01'
    ORDER BY water_level_m, flow_rate_m3_s, power_output_mw
)
SELECT timestamp::DATE AS date, ges_name, river_name, count(*) AS record_count,
       sum(copies)::BIGINT AS landed_count, avg(COLUMNS('^(water_level|flow_rate|power_output)_')) AS "avg_\1"
FROM clean
GROUP BY ALL
