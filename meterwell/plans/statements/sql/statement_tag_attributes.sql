-- with: judged_statement_rows
SELECT response_id, row_index, tag_key,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS value_type,
    if(value_type = 'string', text, NULL) AS string_value,
    if(value_type = 'number', text::DOUBLE, NULL) AS number_value,
    if(value_type = 'boolean', text::BOOLEAN, NULL) AS boolean_value
FROM (
    SELECT response_id, row_index, unnest(json_keys(tags)) AS tag_key,
        generate_subscripts(json_keys(tags), 1) AS position,
        unnest(json_type(tags, '$.*')) AS kind, unnest(tags ->> '$.*') AS text
    FROM judged_statement_rows WHERE len(c) = 9
)
QUALIFY row_number() OVER (PARTITION BY response_id, row_index, tag_key ORDER BY position DESC) = 1
    AND kind NOT IN ('ARRAY', 'OBJECT')
