-- with: cost_per_job, cost_per_job_run, job_failure_cost, run_repair_cost, current_jobs
SELECT jobs.workspace_id, w.name AS workspace_name, job_id, j.name AS job_name, list_cost,
    earlier_cost, coalesce(billed_runs, 0) AS billed_runs, coalesce(results, 0)::BIGINT AS results,
    coalesce(failures, 0)::BIGINT AS failures, failure_cost,
    coalesce(repaired_runs, 0) AS repaired_runs, coalesce(repairs, 0)::BIGINT AS repairs,
    repair_time_seconds::BIGINT AS repair_time_seconds, repair_cost
FROM (
    FROM (
        SELECT workspace_id, job_id, sum(list_cost) AS list_cost
        FROM cost_per_job WHERE usage_date BETWEEN '2025-03-07' AND '2025-04-06' GROUP BY ALL
    )
    FULL JOIN (
        SELECT workspace_id, job_id, sum(runs) AS results, sum(failures) AS failures,
            sum(list_cost) AS failure_cost
        FROM job_failure_cost WHERE usage_date BETWEEN '2025-03-07' AND '2025-04-06' GROUP BY ALL
    ) USING (workspace_id, job_id)
) jobs
LEFT JOIN (
    SELECT workspace_id, job_id, sum(list_cost) AS earlier_cost
    FROM cost_per_job WHERE usage_date + 61 BETWEEN '2025-03-07' AND '2025-04-06' GROUP BY ALL
) USING (workspace_id, job_id)
LEFT JOIN (
    SELECT workspace_id, job_id, count(DISTINCT run_id) AS billed_runs
    FROM cost_per_job_run WHERE usage_date BETWEEN '2025-03-07' AND '2025-04-06' GROUP BY ALL
) USING (workspace_id, job_id)
LEFT JOIN (
    SELECT workspace_id, job_id, count(*) AS repaired_runs, sum(repairs) AS repairs,
        sum(repair_time_seconds) AS repair_time_seconds, sum(list_cost) AS repair_cost
    FROM run_repair_cost GROUP BY ALL
) USING (workspace_id, job_id)
LEFT JOIN current_jobs j USING (workspace_id, job_id)
LEFT JOIN resource_list w ON w.resource_id = jobs.workspace_id
