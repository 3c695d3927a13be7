-- with: priced_job_usage
SELECT workspace_id, job_id, list(cost) AS run_costs
FROM (
    SELECT workspace_id, job_id, run_id, sum(list_cost) AS cost
    FROM priced_job_usage WHERE run_id IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
