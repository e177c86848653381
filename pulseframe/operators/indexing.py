"""Frequency-ordered label indexing for categorical columns."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.operators.profiling import value_counts

MAX_LABELS = 10_000


def rank_labels_by_frequency(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, ``label_index`` and the category's ``label_count`` per ``category``, ``label`` and group.

    The most frequent label has index 0. Ties are broken alphabetically.
    """
    window = Window.partitionBy("category", *by)
    return value_counts(df, columns, "category", "label", by).withColumns(
        {
            "label_index": F.row_number().over(
                window.orderBy(F.desc("row_count"), "label")
            )
            - 1,
            "label_count": F.count("*").over(window).cast("int"),
        }
    )


def fit_labels(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    max_labels: int = MAX_LABELS,
) -> dict[tuple, tuple[str, ...]]:
    """Return the labels in index order, keyed by column name and the values of ``by``.

    Raises ``ValueError`` if the total number of labels exceeds ``max_labels``.
    """
    ranked = (
        rank_labels_by_frequency(df, columns, by)
        .orderBy("label_index")
        .take(max_labels + 1)
    )
    if len(ranked) > max_labels:
        raise ValueError(f"{', '.join(columns)} hold more than {max_labels} labels")
    labels = defaultdict(tuple)
    for row in ranked:
        labels[tuple(row[key] for key in ("category", *by))] += (row.label,)
    return dict(labels)


def label_index(label: Column, labels: Column) -> Column:
    """Return the zero-based index of ``label`` in the ``labels`` array as a double, or null if it is not found."""
    return (F.nullifzero(F.array_position(labels, label)) - 1).cast("double")
