"""Common DataFrame transformations shared by the reports."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 100_000


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, using a one-row generator so Catalyst cannot inline expensive expressions.

    A plain projection is inlined into every filter that references it, so a line would be parsed once per condition.
    The generator also starts a new method in the generated code. That keeps long chains of rules under the
    JVM's 8,000-byte JIT compilation limit, above which a method is interpreted at a tenth of the speed.
    """
    computed = F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
    return df.select(*(name for name in df.columns if name not in columns), computed)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame to one partition per core if it has fewer. Otherwise return it unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= cores
        else df.repartition(cores)
    )


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per mapping of column names to expressions or constants."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def constant_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Return a generator column for a few constant rows, serialized as one JSON literal parsed at planning time."""
    names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow lets Spark read it without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Merge one-row aggregates with different columns into a single row."""
    unioned = union_all(aggregate_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, consistent with ``groupBy``. Only the left key columns are kept."""
    if not keys:
        raise ValueError("join_groups needs at least one key")
    right_keys = {key: f"{key}_of_right" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Triggers a count, so materialize ``df`` first."""
    return F.broadcast(df) if df.count() <= max_rows else df


def fill_missing_rows(
    report: DataFrame, column: str, names: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Ensure ``report`` has a row for each of ``names``. Added rows have 0 in ``zeros`` and null elsewhere."""
    expected = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )
    return expected.join(report, column, "left").fillna(0, list(zeros))


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even a huge group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)
