-- with: newest_runs
SELECT (row_number() OVER (ORDER BY duration DESC, r.workspace_id, run_id))::INT AS place,
    r.workspace_id, string_split(w.name, '.')[1] AS workspace, job_id, run_id, run_name, attempt,
    start_ms, end_ms, run_type, trigger_type, termination_code, termination_type, duration,
    w.url || '/jobs/' || job_id || '/runs/' || run_id AS run_link
FROM newest_runs r LEFT JOIN resource_list w ON w.resource_id = r.workspace_id
WHERE r.state = 'TERMINATED'
QUALIFY place <= 100
