-- with: priced_usage
WITH days AS (
    SELECT unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE
        AS usage_date
    FROM billing_usage
)
SELECT usage_date, sku_name, count(record_id) AS records,
    coalesce(sum(usage_quantity), 0) AS quantity, coalesce(sum(list_cost), 0) AS list_cost
FROM (SELECT * FROM days, (SELECT DISTINCT sku_name FROM billing_usage))
LEFT JOIN priced_usage USING (usage_date, sku_name)
GROUP BY usage_date, ROLLUP (sku_name)
