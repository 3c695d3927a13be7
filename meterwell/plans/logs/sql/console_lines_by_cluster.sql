-- with: parsed_log_lines
SELECT cluster_id, count(*) AS lines
FROM parsed_log_lines
WHERE regexp_full_match(log_type, '(driver|executor)-(std...|log4j)')
    AND regexp_matches(message, '\S')
GROUP BY ALL
