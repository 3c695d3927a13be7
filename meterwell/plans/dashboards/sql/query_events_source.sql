-- with: query_feed
SELECT *, query_end_time_ms AS event_ms, workspace_url || '/sql/warehouses/' || warehouse_id
    || '/monitoring?queryId=' || query_id AS query_link
FROM query_feed
