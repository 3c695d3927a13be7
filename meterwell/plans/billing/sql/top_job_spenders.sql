-- with: recent_job_usage, current_jobs
SELECT (row_number() OVER (ORDER BY list_cost DESC, job_name NULLS FIRST,
    workspace_name NULLS FIRST, run_as NULLS FIRST))::INT AS place, *
FROM (
    SELECT j.name AS job_name, r.name AS workspace_name, run_as, sum(list_cost) AS list_cost
    FROM recent_job_usage u
    LEFT JOIN current_jobs j USING (workspace_id, job_id)
    LEFT JOIN resource_list r ON r.resource_id = u.workspace_id
    GROUP BY ALL
)
QUALIFY place <= 20
