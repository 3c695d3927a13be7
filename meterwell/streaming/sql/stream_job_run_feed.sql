SELECT * EXCLUDE (polled_at)
FROM (
    SELECT workspace_id, run_id, 'complete' AS event, end_ms AS event_ms, job_id, run_name,
        termination_code,
        if(len(tasks) > 1, coalesce(run_duration, 0), coalesce(setup_duration, 0)
            + coalesce(execution_duration, 0) + coalesce(cleanup_duration, 0)) AS duration,
        polled_at
    FROM job_runs WHERE state = 'TERMINATED'
    UNION ALL
    SELECT workspace_id, run_id, 'start', start_ms, job_id, run_name, NULL, NULL, polled_at
    FROM job_runs
)
WHERE event_ms > 0
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, run_id, event, event_ms ORDER BY polled_at) = 1
