-- uses: dds_energy_consumption
SELECT timestamp::DATE AS date_key, region, city, country, device_type,
       ['winter', 'spring', 'summer', 'autumn'][month(timestamp) % 12 // 3 + 1] AS season,
       count(DISTINCT device_id) AS active_devices, count(DISTINCT location_id) AS active_locations,
       count(*) AS total_measurements, sum(energy_kwh) AS daily_total_consumption,
       avg(energy_kwh) AS daily_avg_consumption, max(energy_kwh) AS daily_peak_consumption,
       min(energy_kwh) AS daily_min_consumption,
       avg(COLUMNS('^(voltage|current|power_factor)(_amp)?$')) AS "daily_avg_\1",
       avg(apparent_power_va * power_factor) AS daily_avg_real_power,
       avg(apparent_power_va) AS daily_avg_apparent_power,
       avg(apparent_power_va * sqrt(1 - power_factor ** 2)) AS daily_avg_reactive_power,
       stddev_samp(energy_kwh) AS daily_consumption_stddev,
       quantile_cont(energy_kwh, 0.95) AS daily_consumption_95th_percentile,
       CASE WHEN round(avg(power_factor), 9) < 0.85 THEN 'poor'
            WHEN round(avg(power_factor), 9) < 0.9 THEN 'acceptable'
            WHEN round(avg(power_factor), 9) < 0.95 THEN 'good' ELSE 'excellent' END AS power_efficiency_rating,
       if(round(avg(energy_kwh), 9) > 200, 'high', if(round(avg(energy_kwh), 9) < 10, 'low', 'normal'))
           AS consumption_level,
       CASE WHEN round(stddev_samp(energy_kwh) / avg(energy_kwh), 9) > 0.75 THEN 'high'
            WHEN round(stddev_samp(energy_kwh) / avg(energy_kwh), 9) > 0.25 THEN 'medium'
            ELSE 'low' END AS data_volatility,
       sum(energy_kwh) / count(DISTINCT (device_id, hour_of_day)) AS avg_consumption_per_device_hour,
       min(timestamp) AS day_start_time, max(timestamp) AS day_end_time
FROM dds_energy_consumption
GROUP BY ALL
