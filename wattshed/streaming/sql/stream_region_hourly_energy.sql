-- uses: dds_energy_consumption
SELECT hour_start, region, count(*) AS readings, sum(energy_kwh) AS total_energy_kwh,
       max(energy_kwh) AS peak_energy_kwh, count(*) FILTER (energy_kwh > 200) AS high_consumption_count,
       count(*) FILTER (voltage_anomaly <> 'normal_voltage') AS voltage_anomaly_count
FROM dds_energy_consumption
GROUP BY ALL
