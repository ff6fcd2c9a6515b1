-- uses: validated_messages
SELECT partition_no, message_offset, timestamp, body ->> 'river_name' AS river_name,
       body ->> 'ges_name' AS ges_name, (body ->> 'water_level_m')::DOUBLE AS water_level_m,
       (body ->> 'flow_rate_m3_s')::DOUBLE AS flow_rate_m3_s,
       (body ->> 'power_output_mw')::DOUBLE AS power_output_mw, strftime(timestamp, '%Y%m')::INT AS month
FROM validated_messages
WHERE topic = 'energy_data_1min' AND reason IS NULL
