-- with: priced_usage
SELECT usage_date, cloud, sku_name, count(*) AS records,
    count(*) FILTER (covers = 0) AS unpriced_records,
    coalesce(sum(usage_quantity) FILTER (covers = 0), 0) AS unpriced_quantity,
    count(*) FILTER (covers = 0 AND overlapped) AS straddling_records,
    count(*) FILTER (covers > 1) AS multi_priced_records,
    coalesce(sum(usage_quantity) FILTER (covers > 1), 0) AS multi_priced_quantity
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM list_prices p
        WHERE p.cloud = u.cloud AND p.sku_name = u.sku_name AND pricing."default" IS NOT NULL
            AND price_start_time < usage_end_time
            AND coalesce(price_end_time > usage_start_time, true)) AS overlapped
    FROM priced_usage u
)
GROUP BY ALL
