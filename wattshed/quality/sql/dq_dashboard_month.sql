WITH daily AS (
    SELECT test_date, table_name, test_type,
           round_even(10000 * count(*) FILTER (result = 'PASS') / count(*), 0) / 100 AS rate
    FROM dq_test_summary WHERE test_date >= '2025-02-18' GROUP BY ALL
), weekly AS (
    SELECT test_type, count(*) AS tests,
           round_even(10000 * count(*) FILTER (result = 'PASS') / count(*), 0) / 100 AS rate
    FROM dq_test_summary WHERE test_date >= '2025-03-13' GROUP BY ALL
), levels AS (
    SELECT 'table_performance' AS data_type, table_name, avg(rate) AS avg_success_rate,
           min(rate) AS min_success_rate, max(rate) AS max_success_rate,
           stddev_samp(rate) AS success_rate_volatility, count(DISTINCT test_date) AS days_checked
    FROM daily GROUP BY table_name
    UNION ALL SELECT 'check_type_performance', test_type, rate, rate, rate, 0, tests FROM weekly
)
SELECT *,
       ['excellent', 'good', 'fair', 'poor', 'critical']
           [1 + len([1 FOR x IN [95, 90, 80, 70] IF round(avg_success_rate, 9) < x])] AS overall_quality_rating
FROM levels
