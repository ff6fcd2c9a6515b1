-- uses: dds_river_flow_clean
SELECT * FROM dds_river_flow_clean ORDER BY timestamp DESC, ges_name, river_name
