-- with: ended_queries
SELECT facet, facet_value, date_trunc('hour', epoch_ms(query_end_time_ms)) AS hour_start,
    count(*) AS executions, sum(coalesce(duration, 0)) / 1000 AS total_seconds
FROM (
    SELECT q.*, 'warehouse' AS facet, name AS facet_value
    FROM ended_queries q LEFT JOIN resource_list ON resource_id = warehouse_id
    UNION ALL
    SELECT *, 'user', user_name FROM ended_queries
)
GROUP BY ALL
