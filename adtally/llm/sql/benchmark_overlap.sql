WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT DISTINCT id AS item_id, words[start:start + 9] AS phrase
    FROM (
        SELECT id, words, unnest(range(1, greatest(len(words) - 8, 2))) AS start
        FROM texts WHERE is_item AND len(words) > 0
    )
), places AS (
    SELECT id, start, word,
           list(word) OVER (
               PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS ahead
    FROM (
        SELECT id, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM texts WHERE NOT is_item
    )
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + len(phrase))) AS place
        FROM places JOIN windows ON word = phrase[1]
        WHERE ahead[1:len(phrase)] = phrase
    )
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
