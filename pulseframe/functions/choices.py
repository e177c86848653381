"""Helpers for building conditional and bucketing column expressions."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Condition = Column | str


def first_match(
    cases: Iterable[tuple[Condition, Any]], otherwise: Any = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. Conditions are columns or SQL predicates."""
    case_expr = None
    for condition, value in cases:
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            F.when(predicate, value)
            if case_expr is None
            else case_expr.when(predicate, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def bucketize(
    value: Column, thresholds: Sequence[float], labels: Sequence[Any]
) -> Column:
    """Return the label of the bucket containing ``value``. Lower bounds are inclusive, and nulls are preserved."""
    *lower_labels, top_label = labels
    lower_buckets = [
        (value < threshold, label)
        for threshold, label in zip(thresholds, lower_labels, strict=True)
    ]
    return first_match([*lower_buckets, (value >= thresholds[-1], top_label)])


def bucket_index(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the zero-based bucket index: the number of ascending ``thresholds`` at or below ``value``."""
    return bucketize(value, thresholds, range(len(thresholds) + 1))


def non_empty_strings(columns: Iterable[Column]) -> Column:
    """Return the non-null, non-empty strings as an array. Unlike ``array_compact``, this supports codegen."""
    empty = F.lit("")
    return F.array_remove(
        F.array(*(F.coalesce(column, empty) for column in columns)), ""
    )


def matching_names(conditions: Mapping[str, Condition]) -> Column:
    """Return the names of all conditions that are true, in input order."""
    return non_empty_strings(
        first_match([(condition, name)]) for name, condition in conditions.items()
    )
