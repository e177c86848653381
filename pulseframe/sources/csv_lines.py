"""Strict parsing of CSV text stored one line per row in a ``line_text`` column."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.choices import first_match
from pulseframe.functions.numeric import DECIMAL, FIXED_POINT, INTEGER, is_full_match
from pulseframe.operators.reshape import ensure_min_partitions, with_computed_columns

NUMBER_FORMATS = {"int": INTEGER, "bigint": INTEGER, "double": FIXED_POINT}

# Inferred types from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _is_header_or_blank(
    line: Column, first_column: str, separator: str = ","
) -> Column:
    escaped_name = re.escape(first_column)
    return line.rlike(
        rf'\A(?: *+\z|(?: *+{escaped_name} *+|"{escaped_name}")(?:{re.escape(separator)}|\z))'
    )


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into raw fields, preserving quotes and padding. Quoted fields may contain the separator."""
    escaped_sep = re.escape(separator)
    field_pattern = F.lit(
        rf'{escaped_sep}("(?:[^"]++|"")*+"(?={escaped_sep}|\z)|[^{escaped_sep}]*+)'
    )
    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), field_pattern)
    return F.when(line.contains('"'), fields).otherwise(F.split(line, escaped_sep))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes, or trim surrounding spaces if it is unquoted."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(is_quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(
        F.trim(field)
    )


def parse_lines(
    lines: DataFrame, column_types: Mapping[str, str], separator: str = ","
) -> DataFrame:
    """Parse lines with :func:`parse_fields`, skipping headers and blank lines."""
    data_lines = ensure_min_partitions(lines).where(
        ~_is_header_or_blank(F.col("line_text"), next(iter(column_types)), separator)
    )
    return parse_fields(data_lines, "line_text", column_types, separator)


def parse_fields(
    lines: DataFrame,
    text_column: str,
    column_types: Mapping[str, str],
    separator: str,
    formats: Mapping[str, str] = NUMBER_FORMATS,
) -> DataFrame:
    """Parse ``text_column`` by position into the numeric columns in ``column_types`` and add a ``malformed`` flag.

    A well-formed line has one field per column. Each is empty or a plain number that fits its type, and may be
    either quoted or padded with spaces. Spark's CSV reader would accept ``NaN``, ``1e2`` and ``68d``, so each
    line is validated against a regex first. The parsed columns are null for malformed lines.
    """
    line = F.col(text_column)
    number_patterns = (formats[dtype] for dtype in column_types.values())
    field_patterns = (
        rf'(?>"(?:{pattern})?"| *+(?:{pattern})? *+)' for pattern in number_patterns
    )
    matches_format = is_full_match(line, re.escape(separator).join(field_patterns))
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**column_types, "unparsed": "string"}.items()
    )
    options = {
        "sep": separator,
        "columnNameOfCorruptRecord": "unparsed",
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
    }
    parsed_df = with_computed_columns(
        lines, record=F.when(matches_format, F.from_csv(line, schema, options))
    )

    overflow_checks = [
        f"abs(record.{name}) <=> double('inf') IS FALSE"
        for name, dtype in column_types.items()
        if dtype == "double"
    ]
    is_well_formed = F.expr(
        " AND ".join(
            ["record IS NOT NULL", "record.unparsed IS NULL", *overflow_checks]
        )
    )
    flagged_df = with_computed_columns(
        parsed_df,
        malformed=~is_well_formed,
        record=F.when(is_well_formed, F.col("record")),
    )
    return flagged_df.select(
        *lines.columns, *(f"record.{name}" for name in column_types), "malformed"
    )


def infer_types(
    lines: DataFrame, columns: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Infer each column's narrowest compatible type per group, and count its non-empty and empty fields.

    Lines without exactly one field per column are ignored. A column with no values defaults to ``string``.
    """
    line = F.col("line_text")
    data_lines = ensure_min_partitions(lines).where(
        ~_is_header_or_blank(line, columns[0])
    )
    split_df = with_computed_columns(data_lines, fields=split_fields(line))
    exploded_df = split_df.where(F.size("fields") == len(columns)).select(
        *group_keys, F.posexplode("fields").alias("place", "field")
    )

    typed_df = exploded_df.withColumn("text", unquote(F.col("field"))).withColumn(
        "width", _narrowest_type_index(F.col("text"))
    )
    column_stats_df = typed_df.groupBy(*group_keys, "place").agg(
        F.max("width").alias("width"),
        F.count("width").alias("filled_count"),
        F.count("*").alias("field_count"),
    )
    return column_stats_df.select(
        *group_keys,
        F.lit(list(columns))[F.col("place")].alias("column_name"),
        F.coalesce(F.get(F.lit(list(INFERRED_TYPES)), "width"), F.lit("string")).alias(
            "inferred_type"
        ),
        "filled_count",
        (F.col("field_count") - F.col("filled_count")).alias("empty_count"),
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that can represent ``text``, or null if empty."""
    type_index = INFERRED_TYPES.index
    integer_type_index = first_match(
        [
            (text.try_cast(dtype).isNotNull(), type_index(dtype))
            for dtype in ("int", "bigint")
        ],
        otherwise=type_index("double"),
    )
    return first_match(
        [
            (text == "", None),
            (is_full_match(text, INTEGER), integer_type_index),
            (is_full_match(text, DECIMAL), type_index("double")),
        ],
        otherwise=type_index("string"),
    )
