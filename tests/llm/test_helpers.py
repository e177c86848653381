"""Test connected components and size-limited sampling."""

import random

from pyspark.sql import functions as F

from pulseframe.llm.components import EDGE_SCHEMA, connected_components
from pulseframe.llm.documents import document_key, sample_training_documents
from pulseframe.operators.reshape import create_small_table
from tests.llm.brute_force import smallest_reachable
from tests.llm.made_up import make_documents


def test_contracts_path_and_star_graphs_across_tasks(scattered):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 200)
    pairs = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], leaf) for leaf in nodes[101:]),
        nodes[70:72],
        nodes[70:72],
    ]
    edges = create_small_table(
        scattered, [sorted(pair, reverse=True) for pair in pairs], EDGE_SCHEMA
    )
    expected = {
        node: root
        for node, root in smallest_reachable(nodes, pairs).items()
        if node != root
    }
    assert sorted(connected_components(edges, links_in_memory=10).collect()) == sorted(
        expected.items()
    )


def test_balanced_sample_respects_row_and_byte_limits_and_includes_rare_labels(spark):
    docs = make_documents(
        spark, [f"text {i:05}" for i in range(300)], lang=["rare"] * 2 + ["usual"] * 298
    )

    def collect_sample(df, max_rows, max_bytes):
        candidates = df.select(
            document_key().alias("key"),
            F.expr("length(text) AS size"),
            F.expr("lang AS label"),
        )
        return sorted(
            sample_training_documents(
                df, candidates, max_rows, max_bytes, balanced=True
            ).collect()
        )

    assert (
        sorted(row.label for row in collect_sample(docs, 6, 1000))
        == ["rare"] * 2 + ["usual"] * 4
    )
    assert len(collect_sample(docs, 100, 35)) == 3
    assert collect_sample(docs, 6, 1000) == collect_sample(
        docs.union(docs).repartition(3), 6, 1000
    )
