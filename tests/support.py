"""Helpers for building synthetic tables and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseframe.schema import TABLE_SCHEMAS

# A synthetic patient with typical values, as an examination record and as request inputs.
BASE_RECORD = {
    "id": 1,
    "age": 35 * 365,
    "gender": 1,
    "height": 170,
    "weight": 60.0,
    "ap_hi": 110,
    "ap_lo": 70,
    "cholesterol": 1,
    "gluc": 1,
    "smoke": 0,
    "alco": 0,
    "active": 1,
    "cardio": 0,
    "clinic_id": 7,
}
BASE_INPUTS = {
    "age_years": 35,
    **{name: BASE_RECORD[name] for name in list(BASE_RECORD)[2:-2]},
}
FIXED_TIMESTAMP = datetime(2025, 2, 1, 12, tzinfo=UTC)


def make_record(**overrides):
    return {**BASE_RECORD, **overrides}


def make_request_body(**overrides):
    """Build a JSON request body, omitting any field set to ``...``."""
    return json.dumps(
        {
            name: value
            for name, value in {**BASE_INPUTS, **overrides}.items()
            if value is not ...
        }
    )


def request_rows(bodies):
    return [
        {"request_id": i, "received_at": FIXED_TIMESTAMP, "body": body}
        for i, body in enumerate(bodies)
    ]


def form_rows(forms):
    stringified_forms = (
        {name: None if value is None else str(value) for name, value in form.items()}
        for form in forms
    )
    return [
        {"form_id": i, "submitted_at": FIXED_TIMESTAMP, **fields}
        for i, fields in enumerate(stringified_forms)
    ]


def line_rows(lines, file_name="a.csv", first_id=0):
    file_metadata = {"file_name": file_name, "delivered_at": FIXED_TIMESTAMP}
    return [
        {
            **file_metadata,
            "line_id": first_id + line_no,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_parquet(data_dir, table, rows, name=None):
    """Write rows as a Parquet file with the schema of ``table``, and return its path."""
    path = Path(data_dir) / f"{name or table}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    """Build a sort key from exact columns, then rounded floats, so that floating-point error doesn't reorder rows."""

    def rounded_repr(value):
        if isinstance(value, tuple):
            return [rounded_repr(item) for item in value]
        return f"{round(value, 5) + 0.0}" if isinstance(value, float) else repr(value)

    return repr([value for value in row if not isinstance(value, float | tuple)]), repr(
        rounded_repr(row)
    )


def _close(actual, expected):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and tolerating floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, table.to_pylist()), key=_row_sort_key)
        for table in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual_rows, expected_rows) if not _close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
