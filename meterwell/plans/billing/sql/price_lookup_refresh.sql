SELECT account_id, epoch_ms(price_start_time) AS price_start_ms,
    coalesce(epoch_ms(price_end_time), 0) AS price_end_ms, sku_name, cloud, currency_code,
    usage_unit, pricing."default" AS list_price
FROM list_prices
WHERE price_start_time IS NOT NULL AND pricing."default" IS NOT NULL
