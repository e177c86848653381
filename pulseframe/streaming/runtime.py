"""Shared streaming utilities: file sources that read an inbox directory, and idempotent sinks."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from pulseframe.schema import LABEL, RECORD_COLUMNS, TABLE_SCHEMAS
from pulseframe.session import cached, is_local
from pulseframe.sources import files

SCHEMA_FILE = "_schema.json"
UPDATED_TABLE = "counts"
FILES_PER_BATCH = 1000
BATCHES_PER_SNAPSHOT = 8

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# Late data is always accepted, so state is never evicted. RocksDB stores it on executor disks, and changelog
# checkpointing keeps commit cost proportional to each batch's changes. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchSplitter = Callable[[DataFrame], Mapping[str, DataFrame]]

_settings_lock = threading.Lock()


def _inbox_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def read_inbox(
    spark: SparkSession,
    inbox: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
    names: str = "*",
) -> DataFrame:
    """Stream the Parquet files in ``inbox`` that match the glob ``names``, using the schema of ``table``."""
    reader = _inbox_reader(spark, files_per_batch).option("pathGlobFilter", names)
    return reader.schema(TABLE_SCHEMAS[table]).parquet(inbox)


def read_csv_inbox(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the raw lines of the CSV files in ``inbox``.

    Fields are parsed by position, so a header with columns in a different order fails the query.
    """
    lines = (
        _inbox_reader(spark, files_per_batch)
        .text(inbox)
        .selectExpr("_metadata.file_name", "value AS line_text")
    )
    fields = F.split(F.translate("line_text", '" ', ""), ",")
    expected = F.lit(list(RECORD_COLUMNS))
    is_header = F.col("line_text").contains(LABEL) & (
        F.size(F.array_except(expected, fields)) == 0
    )
    error = F.raise_error(
        F.concat(
            "file_name",
            F.lit(f" must have the columns {','.join(RECORD_COLUMNS)} in order"),
        )
    )
    return lines.withColumn(
        "line_text",
        F.when(is_header & (fields != expected), error).otherwise(F.col("line_text")),
    )


def start_append_stream(
    rows: DataFrame, output: str, splitter: BatchSplitter, interval: str | None
) -> StreamingQuery:
    """Split each micro-batch of ``rows`` into tables with ``splitter`` and append them under ``output``.

    Each batch is written to its own partition. A retried batch archives the previous attempt, so no rows are lost
    or duplicated. The checkpoint is also stored under ``output``, and a restarted query resumes from it. The query
    triggers every ``interval``; without an interval, it processes all available input and stops.
    """
    for name, table in splitter(rows).items():
        _write_schema(table, f"{output}/{name}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, table in splitter(batch_df).items():
                partition_path = f"{output}/{name}/batch={batch_id}"
                files.archive(batch_df.sparkSession, partition_path)
                table.write.parquet(partition_path)

    return _start(rows, output, write_batch, "append", interval)


def start_update_stream(
    rows: DataFrame, output: str, keys: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Like :func:`start_append_stream`, but for an aggregation by ``keys`` whose batches contain only changed rows.

    Batches rotate through the slots of two generations. The first batch of a generation also compacts the other
    generation into a snapshot, freeing its slots for reuse, so the table doesn't grow with the number of batches.
    A run overwrites only the slots it wrote itself and archives those from previous runs.
    """
    location = f"{output}/{UPDATED_TABLE}"
    written_partitions = set()
    _write_schema(rows, location)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        generation, slot = divmod(
            batch_id % (2 * BATCHES_PER_SNAPSHOT), BATCHES_PER_SNAPSHOT
        )
        versions = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
        if batch_id and not slot:
            previous_versions = _read_batches(
                batch_df.sparkSession, location, f"/generation={1 - generation}"
            )
            versions = _get_latest_versions(
                versions.unionByName(previous_versions), keys
            )
        partition_path = f"{location}/generation={generation}/slot={slot}"
        if partition_path not in written_partitions:
            files.archive(batch_df.sparkSession, partition_path)
            written_partitions.add(partition_path)
        versions.write.mode("overwrite").parquet(partition_path)

    return _start(rows, output, write_batch, "update", interval)


def _start(
    rows: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, int], None],
    mode: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
    )
    with _state_settings(rows.sparkSession):
        return writer.start(checkpointLocation=f"{output}/_progress")


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so a query can copy them when it starts."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Spark never coalesces streaming partitions, and the default of 200 state stores would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def _write_schema(table: DataFrame, location: str) -> None:
    files.write_json(
        table.sparkSession, f"{location}/{SCHEMA_FILE}", table.schema.jsonValue()
    )


def _read_batches(spark: SparkSession, location: str, part: str = "") -> DataFrame:
    schema = StructType.fromJson(
        files.read_json(spark, f"{location}/{SCHEMA_FILE}")
    ).add("batch", "long")
    return spark.read.schema(schema).parquet(location + part).select(*schema.names)


def _get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), "batch").alias("latest"))
        .select(*keys, "latest.*")
    )


def read_appended(spark: SparkSession, location: str) -> DataFrame:
    """Read all rows of a table written by :func:`start_append_stream`."""
    return _read_batches(spark, location).drop("batch")


def read_updated(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Read the latest row for each key from the output of :func:`start_update_stream`."""
    return _get_latest_versions(
        _read_batches(spark, f"{output}/{UPDATED_TABLE}"), keys
    ).drop("batch")
