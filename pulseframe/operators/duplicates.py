"""Duplicate counting and deduplication that tolerate arbitrary key skew. Nulls compare as equal."""

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.reshape import union_all
from pulseframe.session import estimate_size_bytes

# A record takes about 10 bytes in Parquet and about 250 bytes in memory during deduplication.
SMALL_TABLE_BYTES = 8 * 2**20
ROWS_PER_TASK = 500_000
SAMPLE_ROWS_PER_TASK = 100


def deduplicate(
    df: DataFrame, key: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``key`` of a batch or streaming DataFrame. Rows with the same key must be identical.

    Small tables use Spark's map-side aggregation. That holds all of a task's input rows in memory, so large tables
    are first repartitioned to a fixed partition size instead. Partitioning is planned from a scan of the keys, which
    reads ``source`` if given: a cheaper table with the same keys, such as ``df`` before parsing.

    For streams, Spark would send all duplicates of a key to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    if df.isStreaming:
        return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key))
    source = df if source is None else source
    if estimate_size_bytes(source) <= SMALL_TABLE_BYTES:
        return df.dropDuplicates(list(key))
    return _deduplicate_by_partition(df, list(key), source)


def _deduplicate_by_partition(
    df: DataFrame, key: list[str], source: DataFrame
) -> DataFrame:
    """Repartition to about ``ROWS_PER_TASK`` rows per task and deduplicate within each partition.

    Hot keys are pre-aggregated and shuffled separately. A sample of the keys identifies them and determines the
    partition count. The sample only affects load balancing, never the result.
    """
    # Spark normalizes floating-point grouping keys, so partitioning by them would cause a second shuffle.
    partition_columns = [
        name
        for name, dtype in df.select(*key).dtypes
        if dtype not in ("float", "double")
    ] or key
    key_hash = F.xxhash64(*partition_columns)
    sample = source.select(key_hash.alias("lot")).sample(
        SAMPLE_ROWS_PER_TASK / ROWS_PER_TASK, seed=0
    )
    hot_hashes_agg = F.collect_list(
        F.when(F.col("copies") > SAMPLE_ROWS_PER_TASK / 2, F.col("lot"))
    )
    sample_size, hot_hashes = (
        count_duplicates(sample, ["lot"])
        .agg(F.zeroifnull(F.sum("copies")), hot_hashes_agg)
        .first()
    )
    num_partitions = max(
        math.ceil(sample_size / SAMPLE_ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    is_hot_key = key_hash.isin(hot_hashes)
    non_skewed = (
        df.where(~is_hot_key)
        .repartition(num_partitions, *partition_columns)
        .dropDuplicates(key)
    )
    return (
        non_skewed.unionByName(df.where(is_hot_key).dropDuplicates(key))
        if hot_hashes
        else non_skewed
    )


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count as ``copies``."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def summarize_duplicates(counts_by_basis: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate statistics for each named result of :func:`count_duplicates`, with its name as ``basis``."""
    return union_all(
        counts.agg(
            F.lit(basis).alias("basis"),
            F.expr("coalesce(sum(copies), 0) AS total_rows"),
            F.expr("count(*) AS unique_rows"),
            F.expr("coalesce(sum(copies - 1), 0) AS duplicate_rows"),
            F.expr("count_if(copies > 1) AS repeated_groups"),
            F.expr("coalesce(max(copies), 0) AS largest_group"),
        )
        for basis, counts in counts_by_basis.items()
    )


def first_distinct(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return one row for each of the ``k`` smallest values of a non-null ``key``, without a full table shuffle.

    The minimum keys of any ``k`` hash buckets are distinct, so the largest of them is an upper bound on the result's
    keys. Only the few rows up to that bound need to be deduplicated.
    """
    bucket_minima = df.groupBy(F.pmod(F.xxhash64(key), F.lit(100 * k))).agg(
        F.min(key).alias(key)
    )
    lowest_minima = bucket_minima.orderBy(key).take(k)
    candidates = (
        df.where(F.col(key) <= lowest_minima[-1][key])
        if len(lowest_minima) == k
        else df
    )
    return deduplicate(candidates, [key]).orderBy(key).limit(k)
