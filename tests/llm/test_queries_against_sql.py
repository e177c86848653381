"""Compare the vector queries with reference SQL on sample vectors plus synthetic near-duplicates and invalid rows."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseframe.llm import queries, sql
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_duplicates, sql.COSINE_COMPONENTS),
        (queries.neighbour_search, sql.LARGEST_INNER_PRODUCTS),
    ],
    ids=["duplicates", "neighbours"],
)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, query, statement):
    sample = np.array(
        pq.read_table(f"{small_dir}/embeddings.parquet")["embedding"].to_pylist()
    )
    near_duplicates = sample[:30] + np.random.default_rng(0).normal(
        0, 0.045, (3, 30, sample.shape[1])
    ).cumsum(axis=0)
    vectors = [
        None,
        [0.0] * sample.shape[1],
        *sample.tolist(),
        *np.concatenate(near_duplicates).tolist(),
    ]
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("embeddings", table).sql(statement).to_arrow_table()
        )
    assert_tables_equal(query(spark, str(tmp_path)).toArrow(), expected)
