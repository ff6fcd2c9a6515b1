-- uses: river_flow_stream_ingest
-- The keys and counts of the river chain. Which of a key's messages it keeps depends on the batches.
SELECT ges_name, timestamp, river_name, count(*) AS ods_rows,
       count(*) OVER (PARTITION BY ges_name, timestamp::DATE) AS day_record_count
FROM river_flow_stream_ingest
WHERE ges_name IS NOT NULL AND river_name IS NOT NULL AND timestamp >= '2020-01-01'
GROUP BY ges_name, timestamp, river_name
