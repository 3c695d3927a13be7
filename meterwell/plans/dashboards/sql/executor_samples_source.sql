-- with: executor_sample_feed
SELECT *, epoch_ms(polled_at) AS event_ms FROM executor_sample_feed
