-- Every document is compared with every item it shares a shingle with. Ids are taken to be unique.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
split AS (
    SELECT
        is_item,
        id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
words AS (
    SELECT
        is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    )
    QUALIFY place <= greatest(n - 4, 1)
),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles
    WHERE is_item
),
leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING share >= 0.75
)
SELECT
    doc_id,
    count(share) > 0 AS contaminated,
    count(share) AS n_items,
    coalesce(max(share), 0) AS containment,
    coalesce(string_agg(item_id::VARCHAR, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
