-- with: log_horizons
WITH events AS (
    SELECT *, if(kind = 'update_progress', details.update_progress.state, NULL) AS state
    FROM log_horizons
    WHERE origin.update_id IS NOT NULL AND (kind = 'create_update' AND details IS NOT NULL
        OR kind = 'update_progress' AND details.update_progress IS NOT NULL)
)
SELECT horizon, origin.update_id AS update_id,
    last(workspace_id ORDER BY position) AS workspace_id,
    last(origin.pipeline_id ORDER BY position) AS pipeline_id,
    last(origin.pipeline_name ORDER BY position) AS pipeline_name,
    last(origin.cluster_id ORDER BY position) AS cluster_id,
    last(state ORDER BY position) FILTER (state != '') AS status,
    min(event_ms) FILTER (kind = 'create_update') AS creation_ms,
    min(event_ms) FILTER (state = 'WAITING_FOR_RESOURCES') AS wait_start_ms,
    min(event_ms) FILTER (state = 'INITIALIZING') AS start_ms,
    min(event_ms) FILTER (state IN ('COMPLETED', 'CANCELED', 'FAILED')) AS completion_ms,
    epoch_ms(TIMESTAMP '2025-03-24 23:59:55') AS cursor_ms
FROM events
GROUP BY 1, 2
