"""Embedding deduplication: exact search for pairs above a cosine threshold, using dual cover tree traversal.

Spark handles the top level of the tree. Each distinct vector is assigned to its nearest pivot's Voronoi cell, and each
cell is split into shards of bounded size. A vector is replicated to another shard as a query only if neither the
cell's covering radius nor the hyperplane between the two pivots rules out a match. Each task compares a shard's trees
with each other and with the tree of each query block. Edges are counted and merged per tree node, so pairs within a
dense cluster are never enumerated.

Pruning depends on how well the data clusters. Runtime is quadratic for uniformly distributed high-dimensional vectors.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.arrays import coverage_mask, list_array, concat_ranges
from pulseframe.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    shuffle_partitions,
    sorted_groups,
)
from pulseframe.llm.components import min_label_per_component, contract_to_stars
from pulseframe.llm.cover_tree import CoverTree, find_similar_node_pairs
from pulseframe.llm.vectors import (
    ROUNDING_TOLERANCE,
    as_matrix,
    chord_distance,
    l2_normalize,
    is_valid_embedding,
)
from pulseframe.operators.joins import left_join_lookup
from pulseframe.session import write_scratch_table

MIN_COSINE = 0.9
MAX_PIVOTS = 2048
TREE_ROWS = 4096
# Fewer shards mean less replication, so shard size grows with the table up to this many values (rows x dimensions).
MAX_SHARD_VALUES = 1 << 22

_BLOCK_ROWS = 1024
_TALLIES_IN_MEMORY = 1 << 19
# Assumed maximum number of values per row when estimating broadcast size.
_VALUES_PER_ROW = 16


class _Block(NamedTuple):
    """A cover tree and the ``rows`` of its distinct vectors, in tree order."""

    tree: CoverTree
    rows: pa.RecordBatch

    @classmethod
    def of(cls, rows: pa.RecordBatch, width: int) -> "_Block":
        tree = CoverTree(as_matrix(rows["embedding"], width))
        return cls(tree, rows.drop_columns("embedding").take(tree.order))


_BlockPairs = Iterator[tuple[_Block, _Block]]


class _VoronoiCells(NamedTuple):
    """Each cell's pivot, covering radius and number of shards."""

    pivots: np.ndarray
    radii: np.ndarray
    shard_counts: np.ndarray


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, min_cosine: float = MIN_COSINE, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` (the number of other matching rows), ``component_id`` and ``kept`` for each row.

    Rows match if their double-precision cosine similarity is at least ``min_cosine``. ``component_id`` is the smallest
    id in the row's connected component, and ``kept`` is true if it equals the row's id. Invalid vectors never match.
    Duplicate rows count separately and match each other. ``component_id`` is null only if every id in the component
    is null. Other columns are ignored.
    """
    vectors_df = _rows(embeddings_df)
    index = _Index.of(vectors_df, tree_rows)
    edge_counts_df = write_scratch_table(
        index.traverse(min_cosine, _count_edges, "node bigint, parent bigint, n bigint")
    )

    min_labels_df = min_label_per_component(
        index.nodes, edge_counts_df.where("node != parent").select("node", "parent")
    )
    results_df = (
        index.nodes.join(
            edge_counts_df.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
        )
        .join(min_labels_df, "node", "left")
        .selectExpr(
            "embedding",
            "copies - 1 + zeroifnull(n) AS n",
            "coalesce(smallest, label) AS smallest",
        )
    )
    return left_join_lookup(
        vectors_df,
        results_df,
        ["embedding"],
        index.count * index.width // _VALUES_PER_ROW,
    ).selectExpr(
        "vec_id",
        "zeroifnull(n) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "coalesce(smallest, vec_id) <=> vec_id AS kept",
    )


def find_similar_pairs(
    embeddings_df: DataFrame, min_cosine: float = MIN_COSINE, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """Return each matching pair of distinct vectors once, with their smallest ids as ``left_id`` and ``right_id``."""
    return _Index.of(_rows(embeddings_df), tree_rows).traverse(
        min_cosine, _list_edges, "left_id bigint, right_id bigint"
    )


def _rows(embeddings_df: DataFrame) -> DataFrame:
    return embeddings_df.select(
        F.col("vec_id").cast("bigint"),
        F.when(is_valid_embedding(), F.col("embedding")).alias("embedding"),
    )


class _Index(NamedTuple):
    """Index of ``count`` distinct valid vectors, each a ``node`` with a row count (``copies``) and minimum id (``label``)."""

    nodes: DataFrame
    count: int
    width: int
    tree_rows: int
    cells: _VoronoiCells

    @classmethod
    def of(cls, rows: DataFrame, tree_rows: int) -> "_Index":
        grouped = rows.dropna(subset="embedding").groupBy("embedding")
        distinct_df = grouped.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("label")
        )
        nodes_df = write_scratch_table(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        count, width = nodes_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        num_partitions = shuffle_partitions(rows.sparkSession)
        shard_rows = min(
            max(count // num_partitions, tree_rows), math.ceil(MAX_SHARD_VALUES / width)
        )
        return cls(
            nodes_df,
            count,
            width,
            tree_rows,
            _fit_cells(nodes_df, count, width, shard_rows),
        )

    def traverse(
        self, min_cosine: float, report: Callable[..., Iterator[Columns]], schema: str
    ) -> DataFrame:
        """Route vectors to shards and apply ``report`` to the tree pairs in each shard."""
        if not -1 <= min_cosine <= 1:
            raise ValueError("min_cosine must be from -1 to 1")
        route = partial(
            _assign_shards,
            self.nodes.sparkSession.sparkContext.broadcast(self.cells),
            min_cosine,
        )
        routed_df = map_batches(
            self.nodes,
            route,
            f"{self.nodes.schema.toDDL()}, home int, shards array<int>",
        )
        sharded_df = routed_df.withColumn("shard", F.explode("shards")).withColumn(
            "visits", F.expr("int(shard != home)")
        )
        compare_blocks = partial(
            _compare_block_pairs,
            partial(report, min_cosine),
            self.width,
            self.tree_rows,
        )
        return map_groups(
            sharded_df.drop("home", "shards"),
            "shard",
            compare_blocks,
            schema,
            order=["visits"],
        )


def _compare_block_pairs(
    report: Callable[[_BlockPairs], Iterator[Columns]],
    width: int,
    tree_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    def iter_block_pairs() -> _BlockPairs:
        local_blocks = []
        for is_query, group_batches in sorted_groups(batches, "visits"):
            if not is_query:
                for local_rows in (
                    pa.Table.from_batches(group_batches)
                    .combine_chunks()
                    .to_batches(tree_rows)
                ):
                    local_blocks.append(_Block.of(local_rows, width))
                    yield from product(local_blocks[-1:], local_blocks)
            elif local_blocks:
                for query_rows in _iter_blocks(group_batches):
                    yield from product([_Block.of(query_rows, width)], local_blocks)

    return report(iter_block_pairs())


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    )


def _fit_cells(
    nodes_df: DataFrame, count: int, width: int, shard_rows: int
) -> _VoronoiCells:
    """Sample up to ``MAX_PIVOTS`` pivots, then compute each cell's radius and shard count from all vectors."""
    vectors_df = nodes_df.select("embedding")
    sample_df = vectors_df.orderBy(F.xxhash64("embedding")).limit(
        min(count // shard_rows + 1, MAX_PIVOTS)
    )
    pivots = l2_normalize(as_matrix(sample_df.toArrow()["embedding"], width))
    broadcast_pivots = nodes_df.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, cosines, cell in _assign_nearest_pivots(broadcast_pivots.value, batches):
            yield cell, chord_distance(cosines[np.arange(len(cell)), cell])

    assigned_df = map_batches(vectors_df, assign_cells, "cell int, distance double")
    radii = np.zeros(len(pivots))
    shard_counts = np.ones(len(pivots), int)
    for cell, cell_size, radius in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        radii[cell], shard_counts[cell] = radius, max(round(cell_size / shard_rows), 1)
    return _VoronoiCells(pivots, radii, shard_counts)


def _assign_nearest_pivots(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield rows, their cosine similarity to each pivot, and their cells. Ties within rounding error use the first pivot."""
    for rows in _iter_blocks(batches):
        cosines = l2_normalize(as_matrix(rows["embedding"], pivots.shape[1])) @ pivots.T
        yield rows, cosines, (
            cosines >= cosines.max(axis=1, keepdims=True) - ROUNDING_TOLERANCE**2
        ).argmax(axis=1)


def _assign_shards(
    cells: Broadcast, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Add each vector's ``home`` shard and the list of ``shards`` it is routed to."""
    pivots, radii, shard_counts = cells.value
    shard_offsets = np.cumsum(shard_counts) - shard_counts
    search_radius = chord_distance(min_cosine) + 3 * ROUNDING_TOLERANCE
    for rows, cosines, home_cell in _assign_nearest_pivots(pivots, batches):
        margin = cosines[np.arange(len(home_cell)), home_cell, None] - cosines
        near_boundary = margin <= search_radius * (
            chord_distance(pivots[home_cell] @ pivots.T) + ROUNDING_TOLERANCE
        )
        row, cell = np.nonzero(
            near_boundary & (chord_distance(cosines) <= radii + search_radius)
        )
        row = np.repeat(row, shard_counts[cell])
        shard = concat_ranges(shard_offsets[cell], shard_counts[cell])
        home_shard = (
            shard_offsets[home_cell] + rows["node"].to_numpy() % shard_counts[home_cell]
        )
        # A cross-shard match can be found from either side, so replicate one way only, using parity to balance load.
        should_route = (shard == home_shard[row]) | (
            (shard > home_shard[row]) == (shard + home_shard[row]) % 2
        )
        yield *rows.columns, home_shard, list_array(
            shard[should_route], np.bincount(row[should_route], minlength=len(rows))
        )


def _count_edges(min_cosine: float, meetings: _BlockPairs) -> Iterator[Columns]:
    """Yield matched nodes with their smallest locally connected node as ``parent`` and their edge count as ``n``."""
    buffer = [np.empty((3, 0), np.int64)]
    remaining_capacity = _TALLIES_IN_MEMORY
    for left, right in meetings:
        if (edge_counts := _count_block_edges(min_cosine, left, right)).size:
            buffer.append(edge_counts)
            remaining_capacity -= edge_counts.shape[1]
        if remaining_capacity <= 0:
            buffer = [_merge_edge_counts(np.hstack(buffer))]
            remaining_capacity = _TALLIES_IN_MEMORY
            if buffer[0].shape[1] >= _TALLIES_IN_MEMORY // 2:
                yield buffer[0]
                buffer[0] = buffer[0][:, :0]
    yield _merge_edge_counts(np.hstack(buffer))


def _merge_edge_counts(edge_counts: np.ndarray) -> np.ndarray:
    nodes = np.unique(edge_counts[:2])
    merged = np.stack([nodes, nodes, np.zeros_like(nodes)])
    children, roots = contract_to_stars(*edge_counts[:2])
    merged[1, np.searchsorted(nodes, children)] = roots
    np.add.at(merged[2], np.searchsorted(nodes, edge_counts[0]), edge_counts[2])
    return merged


def _count_block_edges(min_cosine: float, left: _Block, right: _Block) -> np.ndarray:
    """Return a 3 x N array of (node, connected node, partial count of edges to rows in the other block)."""
    left_size = len(left.rows)
    total_size = len(left.rows) + len(right.rows)
    nodes, copies = (
        np.concatenate([left.rows[name], right.rows[name]])
        for name in ("node", "copies")
    )
    cumulative_copies = np.append(0, np.cumsum(copies))
    deltas = np.zeros(total_size + 1, np.int64)
    edges = np.empty((2, 0), int)
    for left_nodes, right_nodes in find_similar_node_pairs(
        left.tree, right.tree, min_cosine
    ):
        starts = np.stack(
            [left.tree.first[left_nodes], left_size + right.tree.first[right_nodes]]
        )
        ends = starts + [left.tree.size[left_nodes], right.tree.size[right_nodes]]
        match_counts = (cumulative_copies[ends] - cumulative_copies[starts])[
            ::-1
        ].ravel()
        np.add.at(deltas, starts.ravel(), match_counts)
        np.add.at(deltas, ends.ravel(), -match_counts)
        adjacent_idx = np.flatnonzero(
            coverage_mask(total_size, starts.ravel(), ends.ravel() - 1)
        )
        edges = np.array(
            contract_to_stars(
                *np.hstack([edges, starts, [adjacent_idx, adjacent_idx + 1]])
            )
        )

    counts = np.cumsum(deltas[:-1])
    if left is right:
        # A self-join finds each edge in both directions and matches each vector with its own copies.
        counts = counts[:left_size] - copies[:left_size]
    matched_idx = np.flatnonzero(counts)
    return np.hstack(
        [
            [nodes[matched_idx], nodes[matched_idx], counts[matched_idx]],
            [*nodes[edges], np.zeros_like(edges[0])],
        ]
    )


def _list_edges(min_cosine: float, meetings: _BlockPairs) -> Iterator[Columns]:
    for left, right in meetings:
        for left_nodes, right_nodes in find_similar_node_pairs(
            left.tree, right.tree, min_cosine
        ):
            left_idx = concat_ranges(
                left.tree.first[left_nodes], left.tree.size[left_nodes]
            )
            right_nodes = np.repeat(right_nodes, left.tree.size[left_nodes])
            match_counts = right.tree.size[right_nodes]
            left_idx = np.repeat(left_idx, match_counts)
            right_idx = concat_ranges(right.tree.first[right_nodes], match_counts)
            dedup_mask = left_idx < right_idx if left is right else ...
            yield left.rows["label"].take(left_idx[dedup_mask]), right.rows[
                "label"
            ].take(right_idx[dedup_mask])
