SELECT day::DATE AS date, count(timestamp) AS record_count, count(DISTINCT device_id) AS device_count
FROM generate_series(DATE '2020-01-01', DATE '2025-03-20', INTERVAL 1 DAY) days(day)
LEFT JOIN energy_consumption_raw ON timestamp::DATE = day::DATE
GROUP BY ALL
