"""Frequency tables, built in a single pass and used to derive all exact distribution statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.reshape import broadcast_if_small, null_safe_join
from pulseframe.operators.running_totals import running_totals
from pulseframe.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Frequencies:
    """Value counts per group, stored as a materialized table of ``keys``, ``value`` and ``row_count``.

    Counts are partially aggregated before the shuffle, so skewed values or groups add no extra cost.
    The table stays distributed, which also makes it safe for high-cardinality columns.
    Spark's exact ``percentile`` would collect all distinct values of a group in one task.
    """

    table: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        name_col: str = "measure",
        by: Sequence[str] = (),
    ) -> Frequencies:
        """Count the values of numeric ``columns``, excluding null and NaN. ``name_col`` holds the column name."""
        numeric_df = df.select(
            *by, *(F.col(column).cast("double") for column in columns)
        )
        unpivoted = numeric_df.unpivot(list(by), list(columns), name_col, "value")
        counts = unpivoted.groupBy(name_col, *by, "value").agg(
            F.count("*").alias("row_count")
        )
        return cls(
            materialize(counts.where("value IS NOT NULL AND NOT isnan(value)")),
            (name_col, *by),
        )

    def where(self, condition: Column) -> Frequencies:
        """Filter the groups or values by ``condition``."""
        return Frequencies(self.table.where(condition), self.keys)

    def regroup(self, *keys: str, **column_exprs: Column) -> Frequencies:
        """Set the columns in ``column_exprs`` in order, then re-aggregate the counts by ``keys``."""
        table = self.table
        for name, column in column_exprs.items():
            table = table.withColumn(name, column)
        counts = table.groupBy(*keys, "value").agg(
            F.sum("row_count").alias("row_count")
        )
        return Frequencies(materialize(counts), keys)

    def describe(self, interpolate: bool = True) -> DataFrame:
        """Compute ``n``, ``distinct_values``, min, max, mode, mean, sample variance and std, and quartiles per group.

        Quartile q is at position (n - 1) * q in the sorted values. Fractional positions are interpolated if
        ``interpolate`` is true and use the lower value otherwise. Ties for the mode resolve to the lowest value.
        """
        weighted = self.table.withColumn("mass", F.col("value") * F.col("row_count"))
        cumulative = running_totals(weighted, self.keys, "value", ["row_count", "mass"])
        stats = cumulative.groupBy(*self.keys).agg(
            F.expr("sum(row_count) AS n"),
            F.expr("count(*) AS distinct_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("min(struct(-row_count, value)).value AS mode_value"),
            F.expr("sum(mass) / sum(row_count) AS mean"),
            F.expr(
                "sum(row_count * pow(value - total_mass / total_row_count, 2)) AS squares"
            ),
            *(
                _quantile(probability, interpolate).alias(name)
                for name, probability in QUARTILES.items()
            ),
        )
        variance = F.expr("try_divide(IF(distinct_values = 1, 0D, squares), n - 1)")
        return stats.withColumns({"variance": variance, "std": F.sqrt(variance)}).drop(
            "squares"
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The cached result of :meth:`describe`, without the mode."""
        return materialize(self.describe().drop("mode_value"))

    @cached_property
    def extremes(self) -> DataFrame:
        """Each group's ``min_value`` and ``max_value``, computed without sorting the values."""
        extremes = self.table.groupBy(*self.keys).agg(
            F.min("value").alias("min_value"), F.max("value").alias("max_value")
        )
        return materialize(extremes)

    def beside(self, group_stats: DataFrame) -> DataFrame:
        """Join the table on ``keys`` to ``group_stats``, which is derived from :attr:`summary` or :attr:`extremes`."""
        return null_safe_join(self.table, broadcast_if_small(group_stats), self.keys)


def _quantile(probability: float, interpolate: bool) -> Column:
    position = f"(total_row_count - 1) * {probability}D"
    lower, upper = (
        f"min(IF(running_row_count > {func}({position}), value, NULL))"
        for func in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * (max({position}) % 1)"
        if interpolate
        else lower
    )
