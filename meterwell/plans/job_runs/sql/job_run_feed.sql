-- with: newest_runs
WITH events AS (
    SELECT *, 'start' AS event, false AS done FROM newest_runs
    WHERE NOT was_reported AND start_ms >= epoch_ms(TIMESTAMP '2025-03-25')
    UNION ALL
    SELECT *, 'complete', true FROM newest_runs WHERE NOT was_reported AND state = 'TERMINATED'
)
SELECT e.workspace_id, run_id, event, job_id, original_attempt_run_id, run_type, run_name,
    trigger_type, description, attempt,
    coalesce(original_attempt_run_id != run_id, true) AS is_retry,
    coalesce(start_ms, 0) AS start_ms, if(done, coalesce(end_ms, 0), NULL) AS end_ms,
    if(done, e.state, NULL) AS state, if(done, termination_code, NULL) AS termination_code,
    if(done, termination_type, NULL) AS termination_type, if(done, duration, NULL) AS duration,
    if(done, coalesce(queue_duration, 0), NULL) AS queue_duration,
    if(done AND NOT has_several_tasks, coalesce(COLUMNS('^(setup|execution|cleanup)_duration'), 0),
        NULL),
    w.name AS workspace_name, w.url AS workspace_url, cluster_id, spark_context_id,
    c.name AS cluster_name, c.source AS cluster_source,
    c.instance_pool_id AS cluster_instance_pool_id
FROM events e
LEFT JOIN resource_list w ON w.resource_id = e.workspace_id
LEFT JOIN resource_list c ON c.resource_id = e.cluster_id
