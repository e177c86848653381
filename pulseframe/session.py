"""Spark session setup, shared scratch storage, and helpers for caching and checkpointing intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, wraps
from statistics import median_low
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pulseframe.sources.files import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many reports repeat the same stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression takes several times longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_ACTIONS = 8

_folder_lock = threading.Lock()
_scoped_tables: ContextVar[list[str]] = ContextVar("tables_of_scope")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pulseframe").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None) or _get_local_folder(spark)
            )
        return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory of the current executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    capacities = [executor.totalOnHeapStorageMemory() for executor in executors]
    # One entry is the driver, which caches rows only in local mode.
    return median_low(capacities or [0]) * max(len(capacities) - 1, 1)


def _get_local_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="pulseframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified destination."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_table_folder(spark: SparkSession) -> str:
    """Return a unique scratch table path, registered for cleanup with the enclosing :func:`scratch_scope`, if any."""
    location = new_scratch_folder(spark, "table")
    _scoped_tables.get([]).append(location)
    return location


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes, without reading any rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # coalesce(1) tells the planner there is a single partition, so later aggregations avoid a shuffle.
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.rdd.getNumPartitions() == 1
        else checkpointed_df
    )


def write_scratch_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back: a compact, columnar :func:`materialize` for large results."""
    spark = df.sparkSession
    location = new_scratch_table_folder(spark)
    df.write.parquet(location, compression=compression)
    return spark.read.schema(df.schema).parquet(location)


def write_chunked_scratch_table(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Like :func:`write_scratch_table`, but limit each read task to ``rows_per_task`` rows, without a shuffle."""
    spark = df.sparkSession
    location = new_scratch_table_folder(spark)
    df.write.option("maxRecordsPerFile", rows_per_task).parquet(location)
    packed_df, per_file_df = (
        session.read.schema(df.schema).parquet(location)
        for session in (spark, _session_without_file_packing(spark))
    )
    # A union inherits the session of its first DataFrame, so downstream steps use the caller's settings.
    return packed_df.limit(0).union(per_file_df)


@lru_cache(maxsize=1)
def _session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Return a separate session whose scans never pack multiple files into one partition."""
    scan_session = spark.newSession()
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes",
        scan_session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    return scan_session


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit."""
    table_locations: list[str] = []
    token = _scoped_tables.set(table_locations)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for fs, path in (
            resolve_hadoop_path(spark, location) for location in table_locations
        ):
            fs.delete(path, True)


def releases_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to run in a :func:`scratch_scope`. Its result must already be written or materialized."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Result:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently, so their small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
