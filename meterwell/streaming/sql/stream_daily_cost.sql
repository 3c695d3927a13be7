-- with: priced_usage
SELECT usage_date, workspace_id, sku_name, count(*) AS records, sum(usage_quantity) AS quantity,
    coalesce(sum(list_cost), 0) AS list_cost
FROM priced_usage
GROUP BY ALL
