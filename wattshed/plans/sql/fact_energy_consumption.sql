-- uses: dds_energy_consumption
SELECT timestamp::DATE AS date_key, hour_of_day AS hour_key, device_id, location_id, device_type, region, city,
       country, ['night', 'morning', 'afternoon', 'evening'][hour_of_day // 6 + 1] AS time_period,
       ['winter', 'spring', 'summer', 'autumn'][month(timestamp) % 12 // 3 + 1] AS season,
       count(*) AS measurement_count, avg(energy_kwh) AS avg_consumption, sum(energy_kwh) AS total_consumption,
       max(energy_kwh) AS max_consumption, min(energy_kwh) AS min_consumption,
       avg(COLUMNS('^(voltage|current|power_factor|apparent_power)(_amp|_va)?$')) AS "avg_\1",
       avg(apparent_power_va * power_factor) AS avg_real_power,
       avg(apparent_power_va * sqrt(1 - power_factor ** 2)) AS avg_reactive_power,
       avg(energy_kwh / 200) AS avg_normalized_consumption, stddev_samp(energy_kwh) AS consumption_stddev,
       quantile_cont(energy_kwh, 0.95) AS consumption_95th_percentile,
       min(timestamp) AS first_measurement_time, max(timestamp) AS last_measurement_time
FROM dds_energy_consumption
GROUP BY ALL
