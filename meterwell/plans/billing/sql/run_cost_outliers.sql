-- with: recent_job_usage, current_jobs
SELECT workspace_id, job_id, name AS job_name, count(*) AS runs, sum(cost) AS total_cost,
    max(cost) AS max_cost, avg(cost) AS mean_cost, quantile_cont(cost::DOUBLE, 0.9) AS p90_cost,
    max_cost::DOUBLE - p90_cost AS deviation
FROM (
    SELECT workspace_id, job_id, run_id, usage_date, sum(list_cost) AS cost
    FROM recent_job_usage WHERE run_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN current_jobs USING (workspace_id, job_id)
GROUP BY 1, 2, 3
