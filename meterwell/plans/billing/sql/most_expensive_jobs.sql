-- with: recent_job_usage, current_jobs
WITH jobs AS (
    SELECT workspace_id, job_id, sum(list_cost) AS list_cost,
        count(DISTINCT run_id) FILTER (usage_date = last_day) AS latest_runs,
        epoch_ms(max(usage_end_time)) AS last_seen_ms
    FROM (
        SELECT *, max(usage_date) OVER (PARTITION BY workspace_id, job_id) AS last_day
        FROM recent_job_usage
    )
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY list_cost DESC, jobs.workspace_id, job_id))::INT AS place,
    jobs.workspace_id, r.name AS workspace_name, job_id, j.name AS job_name, list_cost, latest_runs,
    last_seen_ms
FROM jobs
LEFT JOIN current_jobs j USING (workspace_id, job_id)
LEFT JOIN resource_list r ON r.resource_id = jobs.workspace_id
QUALIFY place <= 100
