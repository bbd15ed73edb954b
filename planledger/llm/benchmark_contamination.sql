WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT list(DISTINCT least(len(words), 10)) AS sizes FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)])
            AS phrase
    FROM (SELECT *, unnest((SELECT sizes FROM sizes)) AS size FROM texts)
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id AS item_id, unnest(range(d.start, d.start + d.size)) AS word
    FROM runs d JOIN runs i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
