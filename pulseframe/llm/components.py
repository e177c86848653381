"""Connected components using alternating star contractions (Kiveris et al., 2014).

Edges always point from a ``node`` to a smaller ``parent``. They are rewired until every component is a star.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.batches import Columns, map_batches
from pulseframe.operators.joins import left_join_lookup
from pulseframe.session import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
MAX_EDGES_IN_MEMORY = 1_000_000


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root, (left, right) = np.arange(len(nodes)), endpoints.reshape(2, len(left))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def connected_components(
    edges_df: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    Each iteration is checkpointed. The number of iterations is logarithmic in the length of the longest path.
    """
    while True:
        edges_df = materialize(_merge_parents(edges_df, links_in_memory))
        if _is_star_forest(edges_df):
            return edges_df
        grandparents_df = edges_df.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        joined_df = left_join_lookup(edges_df, materialize(grandparents_df), ["parent"])
        edges_df = joined_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def min_label_per_component(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum ``label`` in its component as ``smallest``.

    ``nodes_df`` must have one row per node. The result is materialized and excludes isolated nodes.
    """
    children_df = connected_components(edges_df)
    members_df = children_df.union(
        children_df.select(F.col("parent").alias("node"), "parent").distinct()
    )
    min_labels_df = (
        nodes_df.join(members_df, "node")
        .groupBy("parent")
        .agg(F.min("label").alias("smallest"))
    )
    return materialize(
        left_join_lookup(members_df, materialize(min_labels_df), ["parent"]).drop(
            "parent"
        )
    )


def _merge_parents(edges_df: DataFrame, links_in_memory: int) -> DataFrame:
    """Repartition by node to co-locate each node's parents, then contract the edges within each partition."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
            )
            if buffer.shape[1] >= links_in_memory:
                # Keep the last node buffered, as more of its parents may follow. It has at most one per earlier block.
                flush_end = np.searchsorted(buffer[0], buffer[0, -1])
                yield contract_to_stars(*buffer[:, :flush_end])
                buffer = buffer[:, flush_end:]
        yield contract_to_stars(*buffer)

    return map_batches(
        edges_df.repartition("node").sortWithinPartitions("node"),
        contract_partition,
        EDGE_SCHEMA,
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg(F.expr("max(is_child) = 1 AND count(*) > 1 AS unmet"))
        .where("unmet")
        .isEmpty()
    )
