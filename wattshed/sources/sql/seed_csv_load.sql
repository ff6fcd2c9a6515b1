-- uses: csv_records
SELECT file_name, line_no, fields[1]::BIGINT AS device_id, fields[2] AS device_name,
       fields[3]::BIGINT AS device_type_id, fields[4]::BIGINT AS location_id,
       fields[5]::DATE AS installation_date, fields[6]::BIGINT AS power_rating_max,
       fields[7]::BIGINT AS voltage_standard, fields[8] AS manufacturer, fields[9] AS model,
       fields[10] AS serial_number, fields[11] AS status, fields[12]::DATE AS last_maintenance_date,
       fields[13]::DATE AS next_maintenance_date, fields[14]::TIMESTAMP AS created_at,
       fields[15]::TIMESTAMP AS updated_at
FROM csv_records
WHERE kind = 'devices' AND problem IS NULL
