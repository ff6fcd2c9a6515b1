SELECT table_name, test_type, count(*) AS total_tests, count(*) FILTER (result = 'PASS') AS passed_tests,
       count(*) FILTER (result = 'FAIL') AS failed_tests,
       round_even(10000 * passed_tests / total_tests, 0) / 100 AS success_rate,
       row_number() OVER (PARTITION BY table_name ORDER BY success_rate DESC, test_type)::INT AS rank_no
FROM dq_test_summary
WHERE test_date >= '2025-03-13'
GROUP BY table_name, test_type
