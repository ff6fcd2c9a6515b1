SELECT row_number() OVER (
           ORDER BY timestamp DESC NULLS LAST, ges_name, river_name, water_level_m, flow_rate_m3_s,
                    power_output_mw
       )::INT AS rank_no,
       timestamp, ges_name, river_name, water_level_m, flow_rate_m3_s, power_output_mw,
       count(*) OVER () AS table_rows
FROM river_flow
QUALIFY rank_no <= 5 AND timestamp IS NOT NULL
