"""Helpers for running Arrow code in Spark tasks, using small slices to bound memory usage."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseframe.llm.arrays import change_mask
from pulseframe.session import new_scratch_folder
from pulseframe.sources.files import write_bytes

SLICE_BYTES = 1 << 20
CODE_ARCHIVE = "pulseframe-tasks.zip"

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]

_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors. Skipped when running from an archive, which ``--py-files`` already ships."""
    package_dir = Path(__file__).resolve().parents[1]
    with _shipping_lock:
        if not package_dir.is_dir() or any(
            name.endswith(CODE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        archive_path = f"{new_scratch_folder(spark, 'code')}/{CODE_ARCHIVE}"
        write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that won't collide with existing columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def replace_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but replace all duplicates and case variants of each name with a single column."""
    renames = {temp_column_name(name): name for name in columns}
    extended_df = df.select(
        "*", *(columns[name].alias(temp_name) for temp_name, name in renames.items())
    )
    return extended_df.drop(*columns).withColumnsRenamed(renames)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of about ``max_bytes`` each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(change_mask(np.cumsum(sizes, dtype=np.int64) // max_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def with_derived_columns(
    df: DataFrame, text_col: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to slices of ``text_col``.

    Only ``text_col`` is serialized to the Python workers.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def derive(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                yield _to_record_batch(
                    func(batch[row_slice]), arrow_schema
                ).to_struct_array()

    # Wrapping the UDF in a generator expression stops predicate pushdown from duplicating it in downstream filters.
    renames = {temp_column_name(name): name for name in spark_schema.names}
    derived_df = df.select("*", F.inline(F.array(derive(text_col))).alias(*renames))
    return derived_df.drop(*spark_schema.names).withColumnsRenamed(renames)


def filter_by_text(
    df: DataFrame, text_col: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with their columns unchanged."""
    mask_col = temp_column_name("passes")
    return (
        with_derived_columns(
            df, text_col, lambda batch: [predicate(batch)], f"{mask_col} boolean"
        )
        .where(mask_col)
        .drop(mask_col)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`map_batches` per group, streaming rows sorted by ``order``. ``key`` is a zero-based group index.

    Groups are few and compute-heavy, so they are assigned to shuffle partitions round-robin to avoid hash skew.
    """

    def apply_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            columns
            for _, group_batches in sorted_groups(batches, key)
            for columns in func(group_batches)
        )

    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        num_partitions, (F.col(key) % num_partitions).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key, *order), apply_per_group, schema
    )


def sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer column ``key`` with an iterator of its batches. Input must be sorted by ``key``."""
    return (
        (value, map(itemgetter(1), runs))
        for value, runs in groupby(_key_runs(batches, key), itemgetter(0))
    )


def _key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        starts = np.flatnonzero(change_mask(batch[key].to_numpy()))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch[key][start].as_py(), batch[start:end]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    )
    return pa.record_batch(
        [
            pa.array(column, field.type)
            for column, field in zip(arrays, schema, strict=True)
        ],
        schema,
    )
