-- with: folded_updates, unreported_flows
WITH seen AS (
    SELECT workspace_id, if(kind = 'pipeline', state, NULL) AS p, NULL AS u, NULL AS f
    FROM resource_list
    UNION ALL SELECT workspace_id, NULL, NULL, NULL FROM flow_events
    UNION ALL SELECT workspace_id, NULL, NULL, status FROM unreported_flows
    UNION ALL SELECT workspace_id, NULL, status, NULL FROM folded_updates
        WHERE horizon = 'due' AND coalesce(completion_ms >= cursor_ms, true)
)
SELECT workspace_id,
    count(*) FILTER (p = 'DELETED') AS deleted_pipelines,
    count(*) FILTER (p = 'DEPLOYING') AS deploying_pipelines,
    count(*) FILTER (p = 'FAILED') AS failed_pipelines,
    count(*) FILTER (p = 'IDLE') AS idle_pipelines,
    count(*) FILTER (p = 'RECOVERING') AS recovering_pipelines,
    count(*) FILTER (p = 'RESETTING') AS resetting_pipelines,
    count(*) FILTER (p = 'RUNNING') AS running_pipelines,
    count(*) FILTER (p = 'STARTING') AS starting_pipelines,
    count(*) FILTER (p = 'STOPPING') AS stopping_pipelines,
    count(*) FILTER (u = 'CREATED') AS created_updates,
    count(*) FILTER (u = 'INITIALIZING') AS initializing_updates,
    count(*) FILTER (u = 'QUEUED') AS queued_updates,
    count(*) FILTER (u = 'RESETTING') AS resetting_updates,
    count(*) FILTER (u = 'RUNNING') AS running_updates,
    count(*) FILTER (u = 'SETTING_UP_TABLES') AS setting_up_tables_updates,
    count(*) FILTER (u = 'STOPPING') AS stopping_updates,
    count(*) FILTER (u = 'WAITING_FOR_RESOURCES') AS waiting_for_resources_updates,
    count(*) FILTER (f = 'IDLE') AS idle_flows,
    count(*) FILTER (f = 'PLANNING') AS planning_flows,
    count(*) FILTER (f = 'QUEUED') AS queued_flows,
    count(*) FILTER (f = 'RUNNING') AS running_flows,
    count(*) FILTER (f = 'STARTING') AS starting_flows
FROM seen
GROUP BY workspace_id
