-- with: folded_flows
SELECT * FROM folded_flows
WHERE horizon = 'all' AND queue_ms IS NOT NULL AND completion_ms IS NOT NULL
