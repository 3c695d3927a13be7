-- with: timed_log_entries
WITH collections AS (
    SELECT collected_at, epoch_ms(collected_at) AS now_ms,
        lag(now_ms, 1, epoch_ms(TIMESTAMP '2025-03-24')) OVER (ORDER BY now_ms) AS cursor_ms
    FROM unnest(['2025-03-25', '2025-03-31 08:00:00', '2025-04-03 11:00:00', '2025-04-03 17:00:00',
        '2025-04-07']::TIMESTAMP[]) AS times(collected_at)
),
runs AS (
    SELECT *, coalesce(start_ms, 0) AS began, state IS NOT DISTINCT FROM 'TERMINATED' AS ended,
        if(coalesce(len(tasks), 0) > 1, coalesce(run_duration, 0), coalesce(setup_duration, 0)
            + coalesce(execution_duration, 0) + coalesce(cleanup_duration, 0)) AS duration
    FROM job_runs JOIN collections ON polled_at <= collected_at
    QUALIFY row_number() OVER (
            PARTITION BY now_ms, workspace_id, run_id ORDER BY polled_at DESC) = 1
        AND (began = 0 OR began >= cursor_ms - 86400000)
        AND NOT (ended AND coalesce(end_ms, 0) < cursor_ms)
),
updates AS (
    SELECT collected_at, cursor_ms, origin.update_id,
        last(workspace_id ORDER BY position) AS workspace_id,
        min(event_ms) FILTER (kind = 'create_update') AS began,
        min(event_ms) FILTER (kind = 'update_progress'
            AND details.update_progress.state IN ('COMPLETED', 'CANCELED', 'FAILED')) AS end_ms
    FROM timed_log_entries JOIN collections ON event_ms <= now_ms - 5000
    WHERE origin.update_id IS NOT NULL AND (kind = 'create_update' AND details IS NOT NULL
        OR kind = 'update_progress' AND details.update_progress IS NOT NULL)
    GROUP BY 1, 2, 3
    HAVING began >= cursor_ms - 86400000 AND coalesce(end_ms >= cursor_ms - 5000, true)
),
queries AS (
    SELECT *, coalesce(query_start_time_ms, 0) AS began
    FROM query_history JOIN collections ON polled_at <= collected_at
    QUALIFY row_number() OVER (PARTITION BY now_ms, query_id ORDER BY polled_at DESC) = 1
        AND status IN ('FINISHED', 'FAILED', 'CANCELED')
        AND (began = 0 OR began >= cursor_ms - 600000)
        AND query_end_time_ms >= cursor_ms - 5000 AND query_end_time_ms < now_ms - 5000
)
SELECT *
FROM (
    SELECT 'job_run_feed' AS feed, workspace_id, run_id::VARCHAR AS entity_id, 'start' AS event,
        began AS event_ms, NULL::BIGINT AS duration, collected_at
    FROM runs WHERE began >= cursor_ms
    UNION ALL
    SELECT 'job_run_feed', workspace_id, run_id::VARCHAR, 'complete', end_ms, duration, collected_at
    FROM runs WHERE ended
    UNION ALL
    SELECT 'update_feed', workspace_id, update_id, 'start', began, NULL, collected_at
    FROM updates WHERE began > cursor_ms - 5000
    UNION ALL
    SELECT 'update_feed', workspace_id, update_id, 'complete', end_ms, end_ms - began, collected_at
    FROM updates WHERE end_ms > cursor_ms - 5000
    UNION ALL
    SELECT 'query_feed', workspace_id, query_id, 'complete', query_end_time_ms, duration,
        collected_at
    FROM queries
)
QUALIFY collected_at = min(collected_at) OVER (
    PARTITION BY feed, entity_id, event, if(feed = 'job_run_feed', (workspace_id, event_ms), NULL))
