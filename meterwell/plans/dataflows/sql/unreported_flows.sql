-- with: folded_flows, folded_updates
SELECT *, epoch_ms(TIMESTAMP '2025-03-24 23:59:55') AS cursor_ms
FROM folded_flows
WHERE horizon = 'due' AND coalesce(completion_ms >= cursor_ms, true)
    AND update_id NOT IN (
        SELECT update_id FROM folded_updates u WHERE u.completion_ms < u.cursor_ms)
