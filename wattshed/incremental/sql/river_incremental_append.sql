WITH after_first AS (
    SELECT *, 1 AS load_run FROM river_flow WHERE received_at < '2024-10-01'
), after_second AS (
    FROM after_first
    UNION ALL SELECT *, 2 FROM river_flow
    WHERE received_at < '2025-01-01'
      AND timestamp > (SELECT ifnull(max(timestamp), TIMESTAMP 'epoch') FROM after_first)
)
FROM after_second
UNION ALL SELECT *, 3 FROM river_flow
WHERE timestamp > (SELECT ifnull(max(timestamp), TIMESTAMP 'epoch') FROM after_second)
