-- uses: dq_suite_run
WITH scored AS (
    SELECT table_name, count(*) AS total_checks, count(*) FILTER (result = 'PASS') AS passed_checks,
           count(*) FILTER (result = 'FAIL') AS failed_checks,
           round_even(10000 * passed_checks / total_checks, 0) / 100 AS success_rate,
           round_even(1000 * passed_checks / total_checks, 0) / 1000 AS dq_score
    FROM dq_suite_run
    GROUP BY table_name
)
SELECT *,
       ['excellent', 'good', 'fair', 'poor', 'critical']
           [1 + len([1 FOR x IN [0.95, 0.9, 0.8, 0.7] IF dq_score < x])] AS quality_rating,
       TIMESTAMP '2025-03-20' AS calculated_at
FROM scored
