SELECT * EXCLUDE (received_at), TIMESTAMP '2025-03-20' AS inserted_at, 'raw_data' AS source,
       strftime(timestamp, '%Y%m')::INT AS month
FROM energy_consumption_raw
