-- with: unreported_flows
SELECT update_id, flow_name, 'complete' AS event,
    * EXCLUDE (horizon, update_id, flow_name, data_quality, cursor_ms)
FROM unreported_flows WHERE queue_ms IS NOT NULL AND completion_ms > cursor_ms
UNION ALL BY NAME
SELECT update_id, flow_name, 'start' AS event, workspace_id, pipeline_id, pipeline_name, flow_id,
    queue_ms
FROM unreported_flows WHERE queue_ms > cursor_ms
