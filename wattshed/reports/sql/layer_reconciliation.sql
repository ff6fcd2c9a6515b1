-- uses: gated_readings, ods_devices, ods_locations
WITH looked_up AS (
    SELECT coalesce(strftime(timestamp, '%Y%m')::INT, 0) AS month, energy_kwh, len(broken) = 0 AS valid,
           (SELECT count(*) FROM ods_devices d WHERE d.device_id = r.device_id) AS known,
           (SELECT count(*) FROM ods_devices d WHERE d.device_id = r.device_id AND status = 'active') AS active,
           (SELECT count(*) FROM ods_locations l WHERE l.location_id = r.location_id) AS places
    FROM gated_readings r
)
SELECT month, count(*) AS raw_rows, count(*) FILTER (NOT valid) AS failed_gate,
       count(*) FILTER (valid AND known = 0) AS no_device,
       count(*) FILTER (valid AND known > 0 AND active = 0) AS inactive_device,
       count(*) FILTER (valid AND active > 0 AND places = 0) AS no_location,
       count(*) FILTER (valid AND active * places > 0) AS matched,
       sum(valid::INT * active * places)::BIGINT AS dds_rows, dds_rows - matched AS multiplied_rows,
       sum(if(valid AND active * places > 1, (active * places - 1) * energy_kwh, 0)) AS multiplied_kwh
FROM looked_up
GROUP BY month
