WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS weights
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           CAST(list_dot_product(asking.weights, other.weights) AS BIGINT) AS score
    FROM usable asking JOIN usable other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
