SELECT *, lower(event_type) AS kind,
    CASE WHEN regexp_full_match(
            event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)')
        THEN epoch_ms(try_strptime(replace(event_time, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'))
    END AS event_ms,
    row_number() OVER (ORDER BY event_ms, event_id) AS position
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries
    FROM flow_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
