WITH texts AS (
    SELECT 'item' AS kind, item_id AS id, text FROM benchmark
    UNION ALL SELECT 'document', doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), words AS (
    SELECT serial, kind, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY serial ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM words
), windows AS (
    SELECT serial, kind, id, width, start, next_ten[:width] AS phrase
    FROM ahead JOIN widths ON width <= len(next_ten)
    WHERE kind = 'document' OR width = least(size, 10)
), hits AS (
    SELECT found.serial, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.width)) AS word
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE found.kind = 'document' AND item.kind = 'item'
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT serial, id, len(words) AS n_words FROM split WHERE kind = 'document') LEFT JOIN hits USING (serial)
GROUP BY serial, id, n_words
