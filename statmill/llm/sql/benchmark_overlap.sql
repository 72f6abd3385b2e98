WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT is_item, id, text_no, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM split)
), windows AS (
    SELECT id AS item_id, len(ten) AS n, array_to_string(ten, ' ') AS words FROM ahead
    WHERE is_item AND len(ten) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + windows.n)) AS place
    FROM (SELECT id, place, array_to_string(ten[:n], ' ') AS words
          FROM ahead, (SELECT DISTINCT n FROM windows) WHERE NOT is_item)
    JOIN windows USING (words)
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       totals.id IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
