-- with: log_horizons
WITH events AS (
    SELECT *, upper(progress.status) AS said,
        said IN ('COMPLETED', 'STOPPED', 'SKIPPED', 'FAILED', 'EXCLUDED') AS ends,
        position <= max(position) FILTER (ends)
            OVER (PARTITION BY horizon, origin.update_id, origin.flow_name) AS counts
    FROM (SELECT *, details.flow_progress AS progress FROM log_horizons)
    WHERE kind = 'flow_progress' AND details.flow_progress IS NOT NULL
        AND origin.update_id IS NOT NULL AND origin.flow_name IS NOT NULL
)
SELECT horizon, origin.update_id AS update_id, origin.flow_name AS flow_name,
    last(workspace_id ORDER BY position) AS workspace_id,
    last(origin.pipeline_id ORDER BY position) AS pipeline_id,
    last(origin.pipeline_name ORDER BY position) AS pipeline_name,
    last(origin.flow_id ORDER BY position) AS flow_id,
    last(said ORDER BY position) FILTER (said != '') AS status,
    min(event_ms) FILTER (said = 'QUEUED') AS queue_ms,
    min(event_ms) FILTER (said = 'PLANNING') AS plan_ms,
    min(event_ms) FILTER (said = 'STARTING') AS start_ms,
    min(event_ms) FILTER (ends) AS completion_ms,
    coalesce(plan_ms, start_ms, completion_ms) - queue_ms AS queue_duration,
    coalesce(start_ms, completion_ms) - plan_ms AS plan_duration,
    completion_ms - start_ms AS duration,
    arg_min(progress.metrics.backlog_bytes, position) FILTER (counts) AS backlog_bytes,
    arg_min(progress.metrics.backlog_files, position) FILTER (counts) AS backlog_files,
    arg_min(progress.metrics.num_output_rows, position) FILTER (counts) AS num_output_rows,
    arg_min(progress.data_quality.dropped_records, position) FILTER (counts) AS dropped_records,
    arg_min(progress.data_quality, position) FILTER (counts) AS data_quality
FROM events
GROUP BY 1, 2, 3
