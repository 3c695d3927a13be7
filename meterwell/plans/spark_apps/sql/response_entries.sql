-- with: readable_responses
SELECT * EXCLUDE (body, entries), (generate_subscripts(entries, 1) - 1)::INT AS entry_index,
    unnest(entries) AS e
FROM readable_responses
