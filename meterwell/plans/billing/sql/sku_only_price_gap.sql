-- with: priced_usage
SELECT sku_name, date_trunc('month', usage_date)::DATE AS usage_month,
    sum(usage_quantity) AS quantity, coalesce(sum(looked_up), 0) AS lookup_cost,
    coalesce(sum(list_cost), 0) AS valid_cost, lookup_cost - valid_cost AS overstated_cost
FROM priced_usage
LEFT JOIN (
    SELECT record_id, sum(usage_quantity::DECIMAL(19, 6) * pricing."default") AS looked_up
    FROM billing_usage JOIN list_prices USING (sku_name)
    WHERE price_start_time IS NOT NULL GROUP BY record_id
) USING (record_id)
GROUP BY 1, 2
