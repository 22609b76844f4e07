WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
        AND list_bool_or([part != 0 FOR part IN embedding])
), links AS MATERIALIZED (
    SELECT one.vec_id AS src, other.vec_id AS dst FROM usable AS one JOIN usable AS other USING (label)
    WHERE src != dst
        AND CASE WHEN len(one.vector) = len(other.vector) THEN list_cosine_similarity(one.vector, other.vector) END >= 0.93
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, dst FROM reach JOIN links ON src = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
