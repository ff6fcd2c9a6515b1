-- uses: validated_messages
SELECT partition_no, message_offset, timestamp, body ->> 'sensor_id' AS sensor_id,
       (body ->> 'temperature')::DOUBLE AS temperature, (body ->> 'humidity')::DOUBLE AS humidity,
       (body ->> 'pressure')::DOUBLE AS pressure, body ->> 'location' AS location,
       strftime(timestamp, '%Y%m')::INT AS month
FROM validated_messages
WHERE topic = 'sensor_data' AND reason IS NULL
