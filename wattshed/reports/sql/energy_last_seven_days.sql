SELECT timestamp::DATE AS date, count(*) AS readings, avg(energy_kwh) AS avg_energy_kwh
FROM energy_consumption_raw
WHERE timestamp >= '2025-03-13'
GROUP BY ALL
