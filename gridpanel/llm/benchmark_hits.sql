WITH texts AS (
    SELECT doc_id, NULL AS item_id, coalesce(text, '') AS text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), coalesce(text, '') FROM benchmark
),
split AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
items AS (SELECT *, least(len(words), 10) AS width FROM split WHERE item_id IS NOT NULL),
windows AS (
    SELECT
        doc_id,
        item_id,
        width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([
            array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)
        ]) AS passage
    FROM (
        FROM items
        UNION ALL
        SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) FROM split WHERE item_id IS NULL
    )
    WHERE width > 0
),
hits AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.start, own.start + own.width)) AS place
    FROM windows AS own
    JOIN windows AS item USING (passage)
    WHERE own.item_id IS NULL AND item.item_id IS NOT NULL
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE item_id IS NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
