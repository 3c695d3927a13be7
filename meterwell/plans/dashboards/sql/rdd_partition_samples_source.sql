-- with: rdd_sample_feed
SELECT *, epoch_ms(polled_at) AS event_ms FROM rdd_sample_feed WHERE sample = 'partition'
