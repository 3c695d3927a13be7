-- with: update_events_source
FROM update_events_source QUALIFY min(event) OVER (PARTITION BY update_id) = 'start'
