-- uses: validated_messages
SELECT partition_no, message_offset, timestamp, body ->> 'trading_zone' AS trading_zone,
       (body ->> 'price_eur_mwh')::DOUBLE AS price_eur_mwh, (body ->> 'volume_mwh')::DOUBLE AS volume_mwh,
       strftime(timestamp, '%Y%m')::INT AS month
FROM validated_messages
WHERE topic = 'energy_data_5min' AND reason IS NULL
