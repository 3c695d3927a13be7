-- with: timed_log_entries, folded_updates
SELECT workspace_id,
    CASE
        WHEN coalesce(kind, '') NOT IN ('create_update', 'update_progress', 'flow_progress')
            THEN 'other_type'
        WHEN origin IS NULL THEN 'no_origin'
        WHEN details IS NULL THEN 'no_details'
        WHEN event_ms IS NULL THEN 'bad_time'
        WHEN event_ms > epoch_ms(TIMESTAMP '2025-04-06 23:59:55') THEN 'too_new'
        WHEN origin.update_id IN (
            SELECT update_id FROM folded_updates WHERE completion_ms < cursor_ms) THEN 'old_update'
        ELSE 'admitted'
    END AS verdict,
    count(*) AS events, sum(deliveries)::BIGINT AS deliveries
FROM timed_log_entries
GROUP BY 1, 2
