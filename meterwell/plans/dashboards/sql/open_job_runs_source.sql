-- with: job_run_events_source
FROM job_run_events_source QUALIFY min(event) OVER (PARTITION BY workspace_id, run_id) = 'start'
