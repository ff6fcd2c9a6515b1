-- uses: csv_records, seed_csv_load
WITH devices AS (
    SELECT DISTINCT ON (device_id) * EXCLUDE (file_name, line_no)
    FROM seed_csv_load
    WHERE device_id IS NOT NULL
    ORDER BY file_name DESC, line_no DESC
), types AS (
    SELECT DISTINCT ON (type_id) fields[1]::BIGINT AS type_id, fields
    FROM csv_records
    WHERE kind = 'device_types' AND problem IS NULL
    ORDER BY file_name DESC, line_no DESC
)
SELECT devices.*, fields[2] AS device_type_name,
       power_rating_max >= fields[4]::BIGINT AND power_rating_max <= fields[5]::BIGINT AS has_usual_rating,
       voltage_standard = fields[6]::BIGINT AS has_usual_voltage,
       next_maintenance_date < '2025-03-20' AS is_service_overdue
FROM devices LEFT JOIN types ON device_type_id = type_id
