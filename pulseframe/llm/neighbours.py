"""Approximate nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, both of bounded size. Each task searches one
shard for one query block, and only its top-k results per query are shuffled for the final merge.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.batches import Columns, map_groups
from pulseframe.llm.vantage_tree import VantageTree
from pulseframe.llm.vectors import as_matrix, is_valid_embedding
from pulseframe.operators.reshape import top_k

RELAXATION = 1.5
# Total vector components per shard or block, e.g. 16,384 vectors of 64 dimensions.
SHARD_VALUES = 1 << 20


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    A query never matches its own id. The score is the double-precision inner product of the original vectors, with ties
    broken by the smaller id. A ``relaxation`` of 1 gives exact results; higher values prune more aggressively. In both
    inputs, rows with a null id or an invalid vector are dropped, and duplicate ids are resolved by keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    vectors = _select_valid_vectors(embeddings, False).unionByName(
        _select_valid_vectors(queries, True)
    )
    candidate_count, query_count, dimension = vectors.agg(
        F.count_if(~F.col("is_query")),
        F.count_if("is_query"),
        F.coalesce(F.max(F.size("embedding")), F.lit(1)),
    ).first()
    num_shards, num_blocks = (
        max(math.ceil(count * dimension / shard_values), 1)
        for count in (candidate_count, query_count)
    )

    def assign_partitions(is_partitioned: Column, num_partitions: int) -> Column:
        """Hash rows matching ``is_partitioned`` to one partition, and replicate the rest to every partition."""
        hash_partition = F.array(
            F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")
        )
        return F.explode(
            F.when(is_partitioned, hash_partition).otherwise(
                F.sequence(F.lit(0), F.lit(num_partitions - 1))
            )
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = pa.Table.from_batches(batches).sort_by("vec_id")
        shard = rows.filter(pc.invert(rows["is_query"]))
        block = rows.filter(rows["is_query"])
        if len(shard) and len(block):
            tree = VantageTree(
                shard["vec_id"].to_numpy(), as_matrix(shard["embedding"], dimension)
            )
            yield tree.search(
                block["vec_id"].to_numpy(),
                as_matrix(block["embedding"], dimension),
                k,
                relaxation,
            )

    deduplicated = vectors.groupBy("vec_id", "is_query").agg(
        F.min("embedding").alias("embedding")
    )
    sharded = deduplicated.withColumn(
        "shard", assign_partitions(~F.col("is_query"), num_shards)
    )
    blocked = sharded.withColumn(
        "block", assign_partitions(F.col("is_query"), num_blocks)
    )
    tiled = blocked.selectExpr(
        *deduplicated.columns, f"shard * {num_blocks}L + block AS tile"
    )
    matches = map_groups(
        tiled, "tile", search_tile, "query_id bigint, vec_id bigint, score double"
    )
    ranked = top_k(matches, k, [F.desc("score"), "vec_id"], ["query_id"])
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def measure_recall(
    embeddings: DataFrame, queries: DataFrame, k: int, relaxation: float = RELAXATION
) -> float | None:
    """Return recall@k for a search with ``relaxation``, or ``None`` if the exact search has no results."""
    exact = find_nearest_neighbours(embeddings, queries, k, 1).select(
        "query_id", "vec_id"
    )
    joined = exact.join(
        find_nearest_neighbours(embeddings, queries, k, relaxation),
        exact.columns,
        "left",
    )
    return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]


def _select_valid_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_valid_embedding())
    return valid_vectors.select(
        F.col("vec_id").cast("bigint"), "embedding", F.lit(is_query).alias("is_query")
    )
