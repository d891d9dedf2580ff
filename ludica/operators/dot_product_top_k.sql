-- For every usable embedding, the five other embeddings of equal length with the largest inner product
-- (computed in double); ties by smaller neighbor_id.
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) > 0
      AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))
), scored AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_dot_product(a.v, b.v) AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND len(a.v) = len(b.v)
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbor_id) AS rank FROM scored)
WHERE rank <= 5
