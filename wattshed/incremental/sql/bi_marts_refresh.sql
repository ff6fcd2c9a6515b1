-- uses: gated_readings, ods_devices, ods_locations
WITH runs(load_run, until) AS (
    VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2025-03-19'), (3, TIMESTAMP 'infinity')
), ods AS (
    SELECT load_run, device_id, location_id, timestamp, energy_kwh
    FROM gated_readings JOIN runs ON received_at < until
    WHERE len(broken) = 0
), dds AS (
    SELECT ods.*, device_name, device_type, manufacturer, model, location_name, region, city, country
    FROM ods
    JOIN ods_devices d ON d.device_id = ods.device_id AND status = 'active'
    JOIN ods_locations l ON l.location_id = ods.location_id
), published AS (
    SELECT load_run, 'ods.ods_energy_consumption' AS table_name, timestamp, device_id, energy_kwh FROM ods
    UNION ALL
    SELECT load_run, 'dds.dds_energy_consumption', timestamp, device_id, energy_kwh FROM dds
    UNION ALL
    SELECT load_run, 'cdm.cdm_energy_consumption_daily', max(timestamp), device_id, sum(energy_kwh)
    FROM dds
    GROUP BY load_run, timestamp::DATE, device_id, location_id, device_name, device_type, manufacturer,
             location_name, region, city, country
    UNION ALL
    SELECT load_run, 'cdm.cdm_device_performance', max(timestamp), device_id, sum(energy_kwh)
    FROM dds
    GROUP BY load_run, device_id, location_id, device_name, device_type, manufacturer, model,
             location_name, region, city, country
)
SELECT load_run, table_name, strftime(timestamp, '%Y%m')::INT AS month, count(*) AS row_count,
       count(DISTINCT device_id) AS devices, sum(energy_kwh) AS energy_kwh
FROM published
GROUP BY ALL
