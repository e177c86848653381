"""Equal-width histograms in one and two dimensions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.frequencies import Frequencies
from pulseframe.operators.reshape import explode_rows, null_safe_join


class Bins(NamedTuple):
    """``count`` equal-width bins from ``low`` to ``high``. Bins are left-closed; the last also includes ``high``."""

    low: Column
    high: Column
    count: Column

    @classmethod
    def spanning(cls, min_value: Column, max_value: Column, count: Column) -> "Bins":
        """Create bins over a value range. A zero-width range is padded by 0.5 on each side."""
        padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
        return cls(min_value - padding, max_value + padding, count)

    def number_of(self, value: Column) -> Column:
        """Return the zero-based index of the bin containing ``value``."""
        return F.least(
            F.floor((value - self.low) * self.count / (self.high - self.low)),
            self.count - 1,
        ).cast("int")

    def edge(self, bin_index: Column) -> Column:
        """Return the lower edge of a bin."""
        return self.low + bin_index * (self.high - self.low) / self.count


def automatic_bin_count() -> Column:
    """Return the number of bins for a row of ``Frequencies.summary``.

    Uses the larger of the Freedman-Diaconis estimate (capped at 2 * sqrt(n)) and the Sturges estimate.
    The logarithm in Sturges' rule is computed from the bit length, since ``log2`` overshoots on some powers of two.
    """
    sturges = "length(bin(n - 1)) + 1"
    freedman_diaconis = (
        "try_divide((max_value - min_value) * pow(n, 1D / 3), 2 * (q3 - q1))"
    )
    count = f"greatest({sturges}, ceil(least({freedman_diaconis}, 2 * sqrt(n))))"
    return F.expr(f"IF(min_value = max_value, 1, int({count}))")


def histogram(frequencies: Frequencies, bin_count: int | None = None) -> DataFrame:
    """Return ``bin_low``, ``bin_high`` and ``row_count`` per group and ``bin_no``, including empty bins.

    Each group's bins span its own range. If ``bin_count`` is omitted, it is chosen automatically.
    """
    keys = frequencies.keys
    if bin_count is None:
        group_stats = frequencies.summary
        count = automatic_bin_count()
    else:
        group_stats = frequencies.extremes
        count = F.lit(bin_count)
    bin_exprs = Bins.spanning(F.col("min_value"), F.col("max_value"), count)
    bin_specs = group_stats.select(
        *keys, *(column.alias(name) for name, column in bin_exprs._asdict().items())
    )
    bins = Bins(*map(F.col, Bins._fields))

    binned = frequencies.beside(bin_specs).withColumn(
        "bin_no", bins.number_of(F.col("value"))
    )
    row_counts = binned.groupBy(*keys, "bin_no").agg(
        F.sum("row_count").alias("row_count")
    )
    all_bins = bin_specs.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), bins.count - 1))
    )
    return null_safe_join(all_bins, row_counts, [*keys, "bin_no"], "left").select(
        *keys,
        "bin_no",
        bins.edge(F.col("bin_no")).alias("bin_low"),
        bins.edge(F.col("bin_no") + 1).alias("bin_high"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    )


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return the minimum and maximum of each column."""
    extremes = df.agg(
        *(
            F.expr(f"array(double(min({name})), double(max({name})))")
            for name in columns
        )
    ).first()
    return {name: tuple(bounds) for name, bounds in zip(columns, extremes)}


def pair_histogram(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    ranges: Mapping[str, tuple[float | None, float | None]],
    bin_count: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a 2D histogram on a square grid for all column ``pairs`` in one pass, omitting empty cells.

    The columns must have no missing values.
    """
    bins = {
        name: Bins.spanning(
            F.lit(low).cast("double"), F.lit(high).cast("double"), F.lit(bin_count)
        )
        for name, (low, high) in ranges.items()
    }
    binned = df.select(
        *by, *(bins[name].number_of(F.col(name)).alias(name) for name in ranges)
    )
    cells = binned.select(
        *by,
        explode_rows(
            {"pair": index, "x_bin": F.col(x), "y_bin": F.col(y)}
            for index, (x, y) in enumerate(pairs)
        ),
    )
    counts = cells.groupBy("pair", *by, "x_bin", "y_bin").agg(
        F.count("*").alias("row_count")
    )

    pair_index = F.col("pair")
    x_cols, y_cols = map(list, zip(*pairs))
    return counts.select(
        F.lit(x_cols)[pair_index].alias("x_measure"),
        F.lit(y_cols)[pair_index].alias("y_measure"),
        *by,
        "x_bin",
        "y_bin",
        F.array(*(bins[x].edge(F.col("x_bin")) for x in x_cols))[pair_index].alias(
            "x_low"
        ),
        F.array(*(bins[y].edge(F.col("y_bin")) for y in y_cols))[pair_index].alias(
            "y_low"
        ),
        "row_count",
    )
