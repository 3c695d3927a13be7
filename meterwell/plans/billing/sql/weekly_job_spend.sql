-- with: priced_usage
WITH weeks AS (
    SELECT workspace_id, date_trunc('week', usage_date)::DATE AS week_start,
        sum(list_cost) AS list_cost
    FROM priced_usage
    WHERE contains(sku_name, 'JOBS') AND workspace_id IS NOT NULL AND covers > 0
    GROUP BY ALL
)
SELECT w.workspace_id, r.name AS workspace_name, w.week_start, w.list_cost,
    e.list_cost AS earlier_cost, w.list_cost - e.list_cost AS cost_change
FROM weeks w
LEFT JOIN weeks e ON e.workspace_id = w.workspace_id AND e.week_start = w.week_start - 28
LEFT JOIN resource_list r ON r.resource_id = w.workspace_id
