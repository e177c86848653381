"""Gaussian kernel density estimation (KDE)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.frequencies import Frequencies
from pulseframe.operators.reshape import null_safe_join

# Beyond this many bandwidths a kernel is below 1e-21 of its peak.
KERNEL_CUTOFF = 10


def density(
    frequencies: Frequencies,
    num_points: int,
    padding: float = 0.0,
    cells_per_bandwidth: int | None = None,
) -> DataFrame:
    """Estimate each group's ``density`` at ``num_points`` evenly spaced values ``x``, indexed by ``point_no``.

    The bandwidth follows Scott's rule, and the grid extends ``padding`` bandwidths beyond the group's range.
    Each row includes its group's summary columns. Groups with fewer than two distinct values are omitted.

    Each distinct value contributes only to grid points within the kernel cutoff. If ``cells_per_bandwidth`` is set,
    values are first binned and replaced by each bin's weighted mean, which suits high-cardinality columns: at 16
    cells, a kernel's error is less than 0.05% of its peak.
    """
    keys = frequencies.keys
    grids = (
        frequencies.summary.where("distinct_values > 1")
        .withColumn("bandwidth", F.expr("std * pow(n, -0.2D)"))
        .withColumn("start", F.col("min_value") - padding * F.col("bandwidth"))
        .withColumn(
            "step",
            (F.col("max_value") + padding * F.col("bandwidth") - F.col("start"))
            / (num_points - 1),
        )
    )
    grid_columns = [*keys, "bandwidth", "start", "step"]
    kernels = frequencies.beside(grids.select(*grid_columns))
    if cells_per_bandwidth:
        cell = F.floor(F.expr("(value - start) / bandwidth") * cells_per_bandwidth)
        kernels = kernels.groupBy(*grid_columns, cell.alias("cell")).agg(
            F.expr("sum(value * row_count) / sum(row_count) AS value"),
            F.expr("sum(row_count) AS row_count"),
        )

    first_point = (
        f"greatest(floor((value - {KERNEL_CUTOFF} * bandwidth - start) / step), 0)"
    )
    last_point = f"least(ceil((value + {KERNEL_CUTOFF} * bandwidth - start) / step), {num_points - 1})"
    contribution = F.expr(
        "row_count * exp(-pow((start + point_no * step - value) / bandwidth, 2) / 2)"
    )
    kernel_points = kernels.withColumn(
        "point_no",
        F.explode(F.expr(f"sequence(int({first_point}), int({last_point}))")),
    )
    kernel_sums = kernel_points.groupBy(*keys, "point_no").agg(
        F.sum(contribution).alias("height")
    )

    grid_points = grids.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    return null_safe_join(grid_points, kernel_sums, [*keys, "point_no"], "left").select(
        *frequencies.summary.columns,
        "point_no",
        F.expr("start + point_no * step AS x"),
        (
            F.expr("coalesce(height, 0) / (n * bandwidth)") / math.sqrt(2 * math.pi)
        ).alias("density"),
    )
