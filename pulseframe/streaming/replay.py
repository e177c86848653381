"""Replay a stored table through a streaming query to backfill its output."""

import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulseframe.session import releases_scratch, new_scratch_table_folder
from pulseframe.sources.files import first_data_files
from pulseframe.sources.tables import read_table, table_path
from pulseframe.streaming.runtime import FILES_PER_BATCH, read_inbox

MIN_BATCHES = 3


@releases_scratch
def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Stream a table's files in place: process one as a smoke test, then restart and process the rest in batches.

    A micro-batch reads whole files, so a table with fewer than three is first copied into three scratch files.
    """
    location = table_path(data_dir, table)
    max_files = MIN_BATCHES * FILES_PER_BATCH
    data_files = first_data_files(spark, location, max_files)
    if len(data_files) < MIN_BATCHES:
        df = read_table(spark, data_dir, table)
        location = new_scratch_table_folder(spark)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / MIN_BATCHES)
        ).parquet(location)
        data_files = first_data_files(spark, location, max_files)

    first_file_glob = re.sub(r"\W", r"\\\g<0>", max(data_files).rpartition("/")[2])
    files_per_batch = min(
        math.ceil((len(data_files) - 1) / (MIN_BATCHES - 1)) or 1, FILES_PER_BATCH
    )
    for pattern in (first_file_glob, "*"):
        start(
            read_inbox(spark, location, table, files_per_batch, pattern)
        ).awaitTermination()
