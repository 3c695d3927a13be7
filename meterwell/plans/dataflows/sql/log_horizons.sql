-- with: timed_log_entries
-- The log twice: all of it for the reports, and the part that is due for the feeds.
SELECT *, 'all' AS horizon FROM timed_log_entries WHERE event_ms IS NOT NULL
UNION ALL
SELECT *, 'due' FROM timed_log_entries WHERE event_ms <= epoch_ms(TIMESTAMP '2025-04-06 23:59:55')
