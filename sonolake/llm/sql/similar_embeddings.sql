-- Links and components of vectors under a cosine of 0.98 within their label.
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
        AND list_bool_or(list_transform(embedding, lambda x: x != 0))
),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.98
),
degrees AS (SELECT a AS vec_id, count(*) AS n FROM links GROUP BY a),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN links ON other = a
)
SELECT vec_id, coalesce(n, 0) AS n_links, min(other) AS component_id, min(other) = vec_id AS kept
FROM reach LEFT JOIN degrees USING (vec_id)
GROUP BY vec_id, n
