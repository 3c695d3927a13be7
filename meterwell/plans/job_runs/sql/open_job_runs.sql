-- with: newest_runs
SELECT r.workspace_id, run_id, job_id, run_name, r.state, start_ms,
    strftime(epoch_ms(start_ms), '%B %d, %Y %H:%M:%S') AS started,
    string_split(w.name, '.')[1] AS workspace,
    w.url || '/jobs/' || job_id || '/runs/' || run_id AS run_link
FROM newest_runs r
SEMI JOIN (FROM job_runs WHERE start_ms > 0) USING (workspace_id, run_id)
ANTI JOIN (FROM job_runs WHERE state = 'TERMINATED') USING (workspace_id, run_id)
LEFT JOIN resource_list w ON w.resource_id = r.workspace_id
