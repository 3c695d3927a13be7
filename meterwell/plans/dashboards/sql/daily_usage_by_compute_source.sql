-- with: priced_usage
SELECT epoch_ms(usage_date) AS event_ms, sku_name, c.name AS cluster_name, h.name AS warehouse_name,
    usage_quantity AS quantity, coalesce(list_cost, 0) AS list_cost
FROM priced_usage
LEFT JOIN resource_list c ON c.resource_id = usage_metadata.cluster_id
LEFT JOIN resource_list h ON h.resource_id = usage_metadata.warehouse_id
