-- with: usage_export, price_lookup_refresh, cost_per_job_run, cost_per_job
-- with: job_failure_cost, run_repair_cost
SELECT query_id, usage_date, count(*) AS row_count, sum(list_cost) AS list_cost
FROM (
    SELECT 'jobs_cost_list_cost_per_job_run' AS query_id, usage_date, list_cost
    FROM cost_per_job_run
    UNION ALL SELECT 'jobs_cost_list_cost_per_job', usage_date, list_cost FROM cost_per_job
    UNION ALL SELECT 'jobs_cost_frequent_failures', usage_date, list_cost FROM job_failure_cost
    UNION ALL SELECT 'jobs_cost_most_retries', NULL, list_cost FROM run_repair_cost
    UNION ALL SELECT 'billing_usage', usage_date, NULL FROM usage_export
    UNION ALL SELECT 'list_prices', NULL, NULL FROM price_lookup_refresh
)
GROUP BY ALL
