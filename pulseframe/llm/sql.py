"""Brute-force DuckDB reference queries that compare all vector pairs, used to test the vector queries."""

_VALID_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE usable AS MATERIALIZED ({_VALID_VECTORS}), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)) >= 0.9
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON reachable.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable GROUP BY vec_id
"""

LARGEST_INNER_PRODUCTS = f"""
WITH usable AS MATERIALIZED ({_VALID_VECTORS}), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM products QUALIFY rank <= 20
"""
