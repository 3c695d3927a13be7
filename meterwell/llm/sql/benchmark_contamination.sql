WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
stretches AS (
    SELECT doc_id, item_id, is_item, n, unnest(range(len(words) - n + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS run
    FROM texts, lengths
    WHERE NOT is_item OR n = least(len(words), 10)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc.doc_id, item.item_id, unnest(range(doc.start, doc.start + doc.n)) AS word
        FROM stretches doc JOIN stretches item USING (run)
        WHERE item.is_item AND NOT doc.is_item
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
