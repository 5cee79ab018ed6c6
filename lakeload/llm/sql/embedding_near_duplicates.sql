WITH RECURSIVE directions AS (
    SELECT vec_id, embedding::DOUBLE[] AS direction
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM directions AS a
    JOIN directions AS b
        ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.direction, b.direction) >= 0.9
), reached (vec_id, one) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links USING (one)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id) AS n_links,
       min(one) AS component_id, vec_id = min(one) AS kept
FROM reached
GROUP BY vec_id
