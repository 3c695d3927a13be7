-- with: flow_expectation_feed, flow_run_events_source
SELECT e.*, event_ms, workspace, cluster_name, short_update
FROM flow_expectation_feed e JOIN flow_run_events_source USING (update_id, flow_name)
WHERE event = 'complete'
