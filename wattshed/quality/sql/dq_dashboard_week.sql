WITH counted AS (
    SELECT CASE grouping(test_type, table_name, test_date)
               WHEN 3 THEN 'Test Type Breakdown' WHEN 5 THEN 'Table Breakdown' WHEN 6 THEN 'Daily Trend'
               ELSE 'Overall DQ Statistics' END AS metric_type,
           coalesce(test_type, table_name, test_date::VARCHAR, 'Last 7 Days') AS time_period,
           count(*) AS total_tests, count(*) FILTER (result = 'PASS') AS passed_tests,
           count(*) FILTER (result = 'FAIL') AS fails
    FROM dq_test_summary
    WHERE test_date >= '2025-03-13'
    GROUP BY GROUPING SETS ((), test_type, table_name, test_date)
)
SELECT * EXCLUDE (fails), if(metric_type = 'Daily Trend', total_tests - passed_tests, fails) AS failed_tests,
       round_even(10000 * passed_tests / nullif(total_tests, 0), 0) / 100 AS overall_success_rate,
       if(metric_type IN ('Table Breakdown', 'Daily Trend'), round(100 - overall_success_rate, 2),
          round_even(10000 * fails / nullif(total_tests, 0), 0) / 100) AS overall_failure_rate
FROM counted
