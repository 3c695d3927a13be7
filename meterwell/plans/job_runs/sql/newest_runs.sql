SELECT *, coalesce(len(tasks), 0) > 1 AS has_several_tasks,
    if(has_several_tasks, coalesce(run_duration, 0), coalesce(setup_duration, 0)
        + coalesce(execution_duration, 0) + coalesce(cleanup_duration, 0)) AS duration,
    state IS NOT DISTINCT FROM 'TERMINATED'
        AND coalesce(end_ms, 0) < epoch_ms(TIMESTAMP '2025-03-25') AS was_reported
FROM job_runs
QUALIFY row_number() OVER (PARTITION BY workspace_id, run_id ORDER BY polled_at DESC) = 1
