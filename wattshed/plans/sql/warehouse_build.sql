-- uses: cdm_energy_consumption_daily, cdm_device_performance, dds_river_flow_clean, dds_market_data_clean
SELECT model, model[:3] AS layer, if(model LIKE '%view', 'view', 'table') AS materialization, row_count,
       energy_kwh
FROM (
    SELECT 'raw_energy_consumption' AS model, count(*) AS row_count, sum(energy_kwh) AS energy_kwh
    FROM energy_consumption_raw
    UNION ALL SELECT 'raw_devices', count(*), NULL FROM devices_raw
    UNION ALL SELECT 'raw_locations', count(*), NULL FROM locations_raw
    UNION ALL SELECT 'ods_energy_consumption', count(*), sum(energy_kwh) FROM ods_energy_consumption
    UNION ALL SELECT 'ods_devices', count(*), NULL FROM ods_devices
    UNION ALL SELECT 'ods_locations', count(*), NULL FROM ods_locations
    UNION ALL SELECT 'dds_energy_consumption', count(*), sum(energy_kwh) FROM dds_energy_consumption
    UNION ALL SELECT unnest(['dds_river_flow_clean', 'dds_river_flow_view']), count(*), NULL
    FROM dds_river_flow_clean
    UNION ALL SELECT unnest(['dds_market_data_clean', 'dds_market_data_view']), count(*), NULL
    FROM dds_market_data_clean
    UNION ALL SELECT 'cdm_energy_consumption_daily', count(*), sum(total_energy_kwh)
    FROM cdm_energy_consumption_daily
    UNION ALL SELECT 'cdm_device_performance', count(*), sum(total_energy_consumed_kwh)
    FROM cdm_device_performance
)
