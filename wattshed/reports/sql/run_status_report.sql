WITH counted AS (
    SELECT if(grouping(dag_id) = 1, 'total', 'job') AS scope, coalesce(dag_id, 'all') AS dag_id,
           count(*) AS total_runs, count(*) FILTER (state = 'success') AS success_runs,
           count(*) FILTER (state = 'failed') AS failed_runs, count(*) FILTER (state = 'running') AS running_runs,
           count(*) FILTER (state = 'queued') AS queued_runs
    FROM job_runs
    WHERE start_date >= '2025-03-19'
    GROUP BY ROLLUP (job_runs.dag_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY scope, failed_runs > 0 ORDER BY dag_id)::INT AS place FROM counted
)
SELECT * EXCLUDE (place), total_runs - success_runs - failed_runs - running_runs - queued_runs AS other_runs,
       if(scope = 'job' AND failed_runs > 0 AND place <= 5, place, NULL) AS failing_rank
FROM numbered
