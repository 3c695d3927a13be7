-- with: typed_log_lines
WITH matched AS (
    SELECT *,
        regexp_extract(if(log_type IN ('driver-stdout', 'executor-stdout'), line, ''),
            '(?s)^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}):[[:space:]]+(.*)',
            ['stamp', 'rest']) AS iso,
        regexp_extract(if(log_type = 'driver-stderr', line, ''),
            '(?s)^[A-Za-z]+\s+([A-Za-z]+\s+\d+\s+\d\d:\d\d:\d\d\s+\d{4})[[:space:]]+(.*)',
            ['stamp', 'rest']) AS c,
        regexp_extract(if(log_type IN ('driver-log4j', 'executor-stderr'), line, ''),
            '(?s)^(\d\d/\d\d/\d\d\s+\d\d:\d\d:\d\d)\s+([A-Za-z]+)[[:space:]]+(.*)',
            ['stamp', 'level', 'rest']) AS log4j
    FROM (SELECT DISTINCT * REPLACE (coalesce(line, '') AS line) FROM typed_log_lines)
    WHERE log_type IS NOT NULL
)
SELECT * EXCLUDE (iso, c, log4j),
    coalesce(
        epoch_ms(epoch_ms(try_strptime(iso.stamp, '%Y-%m-%dT%H:%M:%S.%g%z'))),
        try_strptime(c.stamp, '%b %d %H:%M:%S %Y'),
        try_strptime('20' || log4j.stamp, '%Y/%m/%d %H:%M:%S')) AS log_time,
    nullif(log4j.level, '') AS level,
    if(iso.stamp || c.stamp || log4j.stamp = '', line, iso.rest || c.rest || log4j.rest) AS message
FROM matched
