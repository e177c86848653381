"""Test deduplication of tables that are too large for map-side aggregation."""

import math

import pytest
from pyspark.sql import functions as F

from pulseframe.operators import duplicates
from pulseframe.operators.duplicates import deduplicate
from pulseframe.operators.reshape import create_small_table


@pytest.fixture(autouse=True)
def small_shares(monkeypatch):
    """Force the large-table code path, with 1,000 rows per task."""
    monkeypatch.setattr(duplicates, "SMALL_TABLE_BYTES", -1, raising=False)
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 1000, raising=False)


@pytest.mark.parametrize("keys", [10_000, 40_000])
def test_rows_per_task_stay_bounded_as_table_grows(spark, capsys, keys):
    deduplicated_df = deduplicate(
        spark.range(keys + 500, numPartitions=2).selectExpr(
            f"id % {keys} AS k", "-k AS v"
        ),
        ["k"],
    )
    deduplicated_df.explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in before_shuffle
    rows = deduplicated_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(zip(rows.k, rows.v)) == [(k, -k) for k in range(keys)]
    assert rows.task.value_counts().max() <= 1300


def test_hot_key_is_aggregated_before_shuffle(spark, capsys):
    deduplicated_df = deduplicate(
        spark.range(20_000).selectExpr(
            "IF(id < 3000, id, IF(id % 2 = 0, 7, NULL)) AS k"
        ),
        ["k"],
    )
    deduplicated_df.explain()
    assert "Aggregate" in capsys.readouterr().out.split("Exchange")[-1]
    assert [row.k for row in deduplicated_df.orderBy("k").collect()] == [
        None,
        *range(3000),
    ]


@pytest.mark.parametrize("key", [["k", "x"], ["x"]])
def test_deduplicates_null_nan_and_signed_zero_keys(spark, key):
    df = create_small_table(
        spark,
        [(None, x) for x in (None, math.nan, 0.0, -0.0, 1.5)] * 3,
        "k int, x double",
    )
    assert deduplicate(df, key).count() == 4
    assert deduplicate(df.where("k = 1"), key).count() == 0


def test_partitioning_is_planned_from_source_without_parsing(spark):
    source_df = spark.range(3000)
    parsed_df = source_df.where("assert_true(id < 0) IS NULL")
    assert deduplicate(parsed_df, ["id"], source_df).columns == ["id"]
