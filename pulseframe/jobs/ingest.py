"""Ingest raw CSV files into a typed table of examination records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.reshape import create_small_table
from pulseframe.schema import RECORD_COLUMNS, RECORD_TYPES
from pulseframe.session import cached
from pulseframe.sources.csv_files import REJECTED_FILES_SCHEMA, CsvFiles, read_csv_files
from pulseframe.sources.csv_lines import parse_lines
from pulseframe.sources.tables import is_table, read_as, write_table

logger = logging.getLogger(__name__)


def _read_source(spark: SparkSession, source: str, separator: str = ",") -> CsvFiles:
    """Parse CSV files using their headers, or a ``patient_lines`` table using its fixed field order."""
    if not is_table(source):
        return read_csv_files(spark, source, RECORD_TYPES, separator)
    parsed_df = parse_lines(
        read_as(spark, source, "patient_lines"), RECORD_TYPES, separator
    )
    return CsvFiles(parsed_df, create_small_table(spark, [], REJECTED_FILES_SCHEMA))


def read_csv_records(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV records, dropping malformed lines. Raise ``ValueError`` if any file has an invalid header."""
    parsed_df, rejected_files_df = _read_source(spark, source)
    if rejected_file := rejected_files_df.first():
        raise ValueError(
            f"A file in {source} has an unusable header: {rejected_file.asDict()}"
        )
    return parsed_df.where("NOT malformed").select(*RECORD_COLUMNS)


def ingest(
    spark: SparkSession, source: str, output: str, separator: str = ","
) -> DataFrame:
    """Load CSV data into the ``records`` table and write malformed lines to ``quarantine``.

    Files with missing or duplicate header columns are listed in ``refused_files``. No cleaning is applied, so
    duplicates and implausible values are retained. Returns the written records.
    """
    parsed_df, rejected_files_df = _read_source(spark, source, separator)
    is_malformed = F.col("malformed")
    # Raw text is only needed for malformed lines, so null it out elsewhere to reduce the cache size.
    with cached(
        parsed_df.withColumn("line_text", F.when(is_malformed, F.col("line_text")))
    ) as lines_df:
        error_tables = {
            "quarantine": lines_df.where(is_malformed).drop(
                *RECORD_COLUMNS, "malformed"
            ),
            "refused_files": rejected_files_df,
        }
        for name, df in error_tables.items():
            if row_count := write_table(df, f"{output}/{name}").count():
                logger.warning("%d rows went to %s/%s", row_count, output, name)
        return write_table(
            lines_df.where(~is_malformed).select(*RECORD_COLUMNS), f"{output}/records"
        )
