"""Incrementally ingest a stream of CSV lines into a table of clean records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.functions.choices import first_match
from pulseframe.operators.duplicates import deduplicate
from pulseframe.operators.reshape import union_all
from pulseframe.schema import CLEAN_COLUMNS, RECORD_COLUMNS, RECORD_TYPES
from pulseframe.screening.records import is_plausible, with_age_years
from pulseframe.sources.csv_lines import parse_lines
from pulseframe.streaming import runtime


def ingest_clean(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append new, plausible records to ``records``. Invalid data lines go to ``quarantine`` with a ``reason``.

    Deduplication uses the state store, so the cost of a micro-batch does not grow with the table.
    """
    reason = first_match([("malformed", "malformed"), (~is_plausible(), "implausible")])
    validated_df = with_age_years(parse_lines(lines, RECORD_TYPES)).withColumn(
        "reason", reason
    )

    # Only clean records enter the deduplication state. All quarantined lines are written, including duplicates.
    is_quarantined = F.col("reason").isNotNull()
    new_records = with_age_years(
        deduplicate(
            validated_df.where(~is_quarantined).select(*RECORD_COLUMNS), RECORD_COLUMNS
        )
    )
    output_df = union_all(
        [
            new_records,
            validated_df.where(is_quarantined).select(*lines.columns, "reason"),
        ]
    )

    def split_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "records": batch_df.where(~is_quarantined).select(*CLEAN_COLUMNS),
            "quarantine": batch_df.where(is_quarantined).select(
                *lines.columns, "reason"
            ),
        }

    return runtime.start_append_stream(output_df, output, split_batch, interval)


def read_clean_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the clean records ingested so far."""
    return runtime.read_appended(spark, f"{output}/records")
