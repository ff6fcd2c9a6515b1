WITH runs AS (
    SELECT table_name, column_name, test_type, test_time, bool_or(result = 'FAIL') AS failed
    FROM dq_test_summary WHERE result IN ('PASS', 'FAIL') GROUP BY ALL
), followed AS (
    SELECT *, min(test_time) FILTER (NOT failed)
               OVER (PARTITION BY table_name, column_name, test_type ORDER BY test_time DESC) AS fixed_at
    FROM runs
)
SELECT table_name, column_name, test_type, min(test_time) AS opened_at, count(*) AS failed_runs, fixed_at,
       (epoch_us(fixed_at) - epoch_us(opened_at)) // 1000000 AS seconds_to_fix
FROM followed
WHERE failed
GROUP BY table_name, column_name, test_type, fixed_at
