-- with: folded_updates
WITH kept AS (
    SELECT u.*, c.name AS cluster_name
    FROM folded_updates u LEFT JOIN resource_list c ON c.resource_id = u.cluster_id
    WHERE horizon = 'due' AND creation_ms IS NOT NULL AND coalesce(completion_ms >= cursor_ms, true)
)
SELECT update_id, 'complete' AS event, workspace_id, pipeline_id, pipeline_name, cluster_id,
    cluster_name, status, creation_ms, wait_start_ms, start_ms, completion_ms,
    completion_ms - creation_ms AS duration,
    coalesce(start_ms, completion_ms) - wait_start_ms AS wait_duration,
    completion_ms - start_ms AS run_duration
FROM kept WHERE completion_ms > cursor_ms
UNION ALL BY NAME
SELECT update_id, 'start' AS event, workspace_id, pipeline_id, pipeline_name, cluster_id,
    cluster_name, creation_ms
FROM kept WHERE creation_ms > cursor_ms
