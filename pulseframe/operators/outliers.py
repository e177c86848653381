"""Interquartile range (IQR) fences: box plot statistics, outlier counts and clipping."""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.choices import first_match
from pulseframe.operators.frequencies import QUARTILES, Frequencies
from pulseframe.operators.reshape import explode_rows
from pulseframe.operators.sketches import approximate_quartiles

IQR_MULTIPLIER = 1.5


class Fence(NamedTuple):
    """Lower and upper outlier bounds, as numbers or columns. A value equal to a bound is not an outlier."""

    lower: float | Column
    upper: float | Column

    @classmethod
    def around(
        cls, q1: float | Column, q3: float | Column, multiplier: float = IQR_MULTIPLIER
    ) -> "Fence":
        """Create a fence ``multiplier`` IQRs below ``q1`` and above ``q3``."""
        return cls(q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))

    def excludes(self, value: Column) -> Column:
        """Return whether ``value`` is an outlier."""
        return (value < self.lower) | ((value > self.upper) & ~F.isnan(value))

    def clip(self, value: Column) -> Column:
        """Cast ``value`` to double and clip it to the bounds. Null and NaN are unchanged."""
        number = value.cast("double")
        exceeds_upper = (number > self.upper) & ~F.isnan(number)
        return (
            F.when(number < self.lower, self.lower)
            .when(exceeds_upper, self.upper)
            .otherwise(number)
        )


UNBOUNDED_FENCE = Fence(-sys.float_info.max, sys.float_info.max)


def fit_fences(
    frequencies: Frequencies, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> dict[str, Fence]:
    """Compute each column's fence from its exact quartiles. ``frequencies`` must be keyed by column name only."""
    fences = fit_group_fences(frequencies, multiplier)
    return {column: fences.get((column,), UNBOUNDED_FENCE) for column in columns}


def fit_group_fences(
    frequencies: Frequencies, multiplier: float = IQR_MULTIPLIER
) -> dict[tuple, Fence]:
    """Collect one fence per group key. Intended for a small number of groups, such as columns and folds."""
    quartiles = frequencies.describe().select("q1", "q3", *frequencies.keys).collect()
    return {tuple(key): Fence.around(q1, q3, multiplier) for q1, q3, *key in quartiles}


def clip(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Clip each column in ``fences`` to its bounds. No rows are dropped."""
    return df.withColumns(
        {name: fence.clip(F.col(name)) for name, fence in fences.items()}
    )


def clipped_value(name_col: str, fences: Mapping[str, Fence]) -> Column:
    """Clip a frequency table's ``value`` to the fence of the source column named in ``name_col``."""
    return first_match(
        (F.col(name_col) == column, fence.clip(F.col("value")))
        for column, fence in fences.items()
    )


def box_statistics(
    frequencies: Frequencies, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute ``n``, min, max, quartiles, fences, whiskers, and low and high outlier counts per group.

    A whisker ends at the most extreme value within the fence, but never inside the interquartile range.
    """
    fence = Fence.around(F.col("q1"), F.col("q3"), multiplier)
    box_stats = frequencies.summary.select(
        *frequencies.keys,
        "n",
        "min_value",
        *QUARTILES,
        "max_value",
        fence.lower.alias("lower_fence"),
        fence.upper.alias("upper_fence"),
    )
    aggregated = (
        frequencies.beside(box_stats)
        .groupBy(*box_stats.columns)
        .agg(
            F.expr(
                "least(min(value) FILTER (WHERE value >= lower_fence), q1) AS whisker_low"
            ),
            F.expr(
                "greatest(max(value) FILTER (WHERE value <= upper_fence), q3) AS whisker_high"
            ),
            F.expr("sum(IF(value < lower_fence, row_count, 0)) AS fliers_low"),
            F.expr("sum(IF(value > upper_fence, row_count, 0)) AS fliers_high"),
        )
    )
    return aggregated.withColumn("outliers", F.col("fliers_low") + F.col("fliers_high"))


def outlying_values(
    frequencies: Frequencies, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's distinct outlier values with their ``side`` and ``row_count``."""
    fence = Fence.around(F.col("q1"), F.col("q3"), multiplier)
    value = F.col("value")
    outliers = frequencies.beside(frequencies.summary).where(fence.excludes(value))
    side = F.when(value < fence.lower, "low").otherwise("high")
    return outliers.select(*frequencies.keys, side.alias("side"), "value", "row_count")


def approximate_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute fences from approximate quartiles and an exact count of ``outliers`` for each non-empty ``measure``.

    Scans ``df`` twice without shuffling its values.
    """
    quartiles = (
        approximate_quartiles(df, columns).select("measure", "n", "q1", "q3").collect()
    )

    def build_outlier_stats(
        measure: str, n: int, q1: float | None, q3: float | None
    ) -> dict:
        q1_lit = F.lit(q1).cast("double")
        q3_lit = F.lit(q3).cast("double")
        fence = Fence.around(q1_lit, q3_lit, multiplier)
        return {
            "measure": measure,
            "n": F.lit(n).cast("bigint"),
            "q1": q1_lit,
            "q3": q3_lit,
            "lower_fence": fence.lower,
            "upper_fence": fence.upper,
            "outliers": F.count_if(fence.excludes(F.col(measure))),
        }

    return df.select(
        explode_rows(build_outlier_stats(*row) for row in quartiles)
    ).where("n > 0")
