-- with: priced_usage
SELECT workspace_id, usage_date, coalesce(sum(list_cost), 0)::DOUBLE AS cost
FROM priced_usage
WHERE workspace_id IS NOT NULL
GROUP BY ALL
