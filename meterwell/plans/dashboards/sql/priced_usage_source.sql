-- with: priced_usage
SELECT *, epoch_ms(usage_start_time) AS event_ms FROM priced_usage
