WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_four AS shingle
    FROM words
    WINDOW next_four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(size - 3, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT src, dst FROM common JOIN sizes AS one ON one.doc_id = src JOIN sizes AS other ON other.doc_id = dst
    WHERE 100 * shared >= 85 * (one.size + other.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON src = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM documents LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
