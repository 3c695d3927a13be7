-- with: newest_runs, newest_stages, stage_job_group_links, priced_job_usage
WITH profile AS (
    SELECT r.workspace_id, r.run_id, r.job_id, r.run_name, count(*) AS stages,
        coalesce(sum(executor_run_time), 0)::BIGINT AS executor_run_time,
        coalesce(sum(jvm_gc_time), 0)::BIGINT AS jvm_gc_time,
        coalesce(sum(input_bytes), 0)::BIGINT AS input_bytes,
        coalesce(sum(disk_bytes_spilled), 0)::BIGINT AS disk_bytes_spilled
    FROM newest_stages s
    JOIN stage_job_group_links l USING (app_id, stage_id)
    JOIN newest_runs r ON r.workspace_id = s.workspace_id AND r.job_id = l.job_id
        AND list_contains([task.run_id FOR task IN r.tasks], l.task_run_id)
    GROUP BY 1, 2, 3, 4
)
SELECT p.*, list_cost,
    list_cost::DOUBLE / nullif(executor_run_time / 3600000, 0) AS cost_per_executor_hour
FROM profile p
LEFT JOIN (
    SELECT workspace_id, job_id, run_id, sum(list_cost) AS list_cost
    FROM priced_job_usage GROUP BY ALL
) c ON c.workspace_id = p.workspace_id AND c.job_id = p.job_id::TEXT AND c.run_id = p.run_id::TEXT
