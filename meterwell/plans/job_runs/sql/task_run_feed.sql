-- with: run_tasks
WITH kept AS (
    SELECT * FROM run_tasks
    WHERE NOT was_reported AND NOT (task.state IS NOT DISTINCT FROM 'TERMINATED'
        AND coalesce(task.end_ms, 0) < epoch_ms(TIMESTAMP '2025-03-25'))
), events AS (
    SELECT *, 'start' AS event, false AS done FROM kept
    WHERE task.start_ms >= epoch_ms(TIMESTAMP '2025-03-25')
    UNION ALL
    SELECT *, 'complete', true FROM kept WHERE task.state = 'TERMINATED'
)
SELECT e.workspace_id, job_id, run_id, task.run_id AS task_run_id, event, task.task_key, run_type,
    run_name, trigger_type, coalesce(e.start_ms, 0) AS run_start_ms, task.description, task.attempt,
    coalesce(task.attempt, 0) > 0 AS is_retry, coalesce(task.start_ms, 0) AS start_ms,
    if(done, coalesce(task.end_ms, 0), NULL) AS end_ms, if(done, task.state, NULL) AS state,
    if(done, task.termination_code, NULL) AS termination_code,
    if(done, task.termination_type, NULL) AS termination_type,
    if(done, task_duration, NULL) AS duration,
    if(done, coalesce(task.queue_duration, 0), NULL) AS queue_duration,
    if(done, coalesce(task.setup_duration, 0), NULL) AS setup_duration,
    if(done, coalesce(task.execution_duration, 0), NULL) AS execution_duration,
    if(done, coalesce(task.cleanup_duration, 0), NULL) AS cleanup_duration,
    coalesce(task.cluster_id, e.cluster_id) AS cluster_id,
    if(task.cluster_id IS NULL, e.spark_context_id, task.spark_context_id) AS spark_context_id,
    c.name AS cluster_name, c.source AS cluster_source
FROM events e
LEFT JOIN resource_list c ON c.resource_id = coalesce(task.cluster_id, e.cluster_id)
