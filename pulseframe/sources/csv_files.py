"""Read CSV files with columns in any order, resolving positions from each file's header."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.numeric import DECIMAL
from pulseframe.operators.joins import left_join_lookup
from pulseframe.operators.reshape import ensure_min_partitions, with_computed_columns
from pulseframe.session import materialize
from pulseframe.sources.csv_lines import (
    NUMBER_FORMATS,
    parse_fields,
    split_fields,
    unquote,
)

# Machine-generated files use scientific notation for very large and very small doubles.
FORMATS = {**NUMBER_FORMATS, "double": DECIMAL}
REJECTED_FILES_SCHEMA = (
    "file_name string, absent_columns array<string>, repeated_columns array<string>"
)


class CsvFiles(NamedTuple):
    """Result of a CSV read: data rows from accepted files (``parsed``) and the rejected files (``refused``)."""

    parsed: DataFrame
    refused: DataFrame


def read_csv_files(
    spark: SparkSession,
    location: str,
    column_types: Mapping[str, str],
    separator: str = ",",
) -> CsvFiles:
    """Parse the columns in ``column_types``, locating them by each file's header. Other columns are ignored.

    A file with missing or duplicate required columns is rejected entirely and reported with ``absent_columns`` and
    ``repeated_columns``. Rows from accepted files include ``file_name``, ``line_text`` and a ``malformed`` flag.
    Blank lines and repeated headers are skipped. A line whose field count differs from its header's is malformed.
    """
    raw_df = spark.read.text(location).selectExpr(
        "_metadata.file_path", "_metadata.file_name", "value", "_metadata"
    )
    # Large files are read in blocks. IDs increase within a block, so the header has the first block's lowest ID.
    first_blocks_df = raw_df.where("_metadata.file_block_start = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers_df = first_blocks_df.groupBy("file_path", "file_name").agg(
        F.min_by("value", "place").alias("header")
    )
    required_names = F.lit(list(column_types))
    header_names = F.transform(split_fields(F.col("header"), separator), unquote)
    layouts_df = headers_df.withColumns(
        {
            "width": F.size(header_names),
            "places": F.transform(
                required_names,
                lambda name: F.array_position(header_names, name).cast("int") - 1,
            ),
            "absent_columns": F.array_except(required_names, header_names),
            "repeated_columns": F.filter(
                required_names,
                lambda name: F.size(F.array_remove(header_names, name))
                < F.size(header_names) - 1,
            ),
        }
    )
    layouts_df = materialize(layouts_df)
    is_rejected = F.expr("size(absent_columns) + size(repeated_columns) > 0")

    lines = ensure_min_partitions(
        raw_df.select("file_path", "file_name", F.col("value").alias("line_text"))
    )
    joined_df = left_join_lookup(
        lines,
        layouts_df.where(~is_rejected).select("file_path", "header", "width", "places"),
        ["file_path"],
    )
    data_lines = joined_df.where("line_text != header AND trim(line_text) != ''")
    split_df = with_computed_columns(
        data_lines, fields=split_fields(F.col("line_text"), separator)
    )
    reordered_line = F.concat_ws(
        separator,
        *(F.expr(f"fields[places[{index}]]") for index in range(len(column_types))),
    )
    reordered_df = with_computed_columns(
        split_df, in_order=F.when(F.size("fields") == F.col("width"), reordered_line)
    )
    parsed_df = parse_fields(
        reordered_df.select("file_name", "line_text", "in_order"),
        "in_order",
        column_types,
        separator,
        FORMATS,
    )
    rejected_df = layouts_df.where(is_rejected).select(
        "file_name", "absent_columns", "repeated_columns"
    )
    return CsvFiles(parsed_df.drop("in_order"), rejected_df)
