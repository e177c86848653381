"""Rule-based validation. A rule set is plain data: an ordered list of checks, each an SQL predicate."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.choices import first_match
from pulseframe.functions.numeric import percent
from pulseframe.operators.reshape import with_computed_columns

ERROR_COLUMNS = ("error_code", "error_field")


class Check(NamedTuple):
    """A validation rule. A row fails with error ``code`` on ``field`` unless ``condition`` is true."""

    code: str
    field: str | None
    condition: str


def present(field: str) -> Check:
    """Build a check that the field is not null."""
    return Check("missing", field, f"{field} IS NOT NULL")


def readable(field: str) -> Check:
    """Build a check that the field is not NaN. The readers parse non-numeric text as NaN."""
    return Check("format", field, f"NOT isnan({field})")


def within(field: str, bounds: tuple[float, float]) -> Check:
    """Build a check that the field is within the inclusive ``bounds``."""
    low, high = bounds
    return Check("range", field, f"{field} >= {low} AND {field} <= {high}")


def one_of(field: str, values: Iterable[int]) -> Check:
    """Build a check that the field equals one of ``values``."""
    return Check("range", field, f"{field} IN ({', '.join(map(str, values))})")


def combine_checks(checks: Iterable[Check]) -> Column:
    """Combine the checks with AND, in a form that supports predicate pushdown. The result may be null."""
    return F.expr(" AND ".join(f"({check.condition})" for check in checks) or "true")


def passes_checks(checks: Iterable[Check]) -> Column:
    """Return a non-null boolean column that is true for rows that pass every check."""
    return combine_checks(checks).eqNullSafe(True)


def with_first_failure(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``error_code`` and ``error_field`` for each row's first failed check. Both are null for valid rows."""
    failure_index = first_match(
        (f"({check.condition}) IS NOT TRUE", index)
        for index, check in enumerate(checks)
    )
    error_columns = {
        "error_code": F.get(F.lit([check.code for check in checks]), "failed_check"),
        "error_field": F.get(
            F.lit([check.field for check in checks]), "failed_check"
        ).cast("string"),
    }
    return (
        with_computed_columns(df, failed_check=failure_index)
        .withColumns(error_columns)
        .drop("failed_check")
    )


def is_accepted() -> Column:
    """Return a boolean column that is true where :func:`with_first_failure` recorded no error."""
    return F.col("error_code").isNull()


def fill_defaults(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Fill nulls and missing columns with their defaults, as doubles. NaN is preserved for validation."""
    columns = {
        name: F.col(name) if name in df.columns else F.lit(None) for name in defaults
    }
    return df.withColumns(
        {
            name: F.coalesce(columns[name], F.lit(float(value)))
            for name, value in defaults.items()
        }
    )


def count_violations(predicates: Mapping[str, str]) -> list[Column]:
    """Return one aggregate per named SQL predicate, counting the rows that match it."""
    return [
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in predicates.items()
    ]


def violation_totals(
    df: DataFrame, predicates: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and the :func:`count_violations` aggregates for each group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"), *count_violations(predicates)
    )


def unpivot_violation_totals(
    totals: DataFrame, rule_names: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot :func:`violation_totals` to one row per group and ``rule_name``, with ``violations`` and ``percent``."""
    unpivoted = totals.unpivot(
        [*by, "row_count"], list(rule_names), "rule_name", "violations"
    )
    return unpivoted.withColumn("percent", percent("violations", "row_count"))
