WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       (row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_dot_product(q.steps, c.steps) DESC, c.vec_id
       ))::INT AS rank,
       c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
