"""Cumulative sums ordered by a numeric column, for groups too large for one task.

Used to compute exact quantiles and exact ROC curves.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.operators.reshape import broadcast_if_small, null_safe_join
from pulseframe.session import materialize

ROWS_PER_BUCKET = 100_000
MIN_BUCKETS_PER_CORE = 4
MAX_BUCKETS = 50_000
SAMPLE_ROWS_PER_BUCKET = 200


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sum_columns: Sequence[str],
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``running_*`` (inclusive cumulative sum), ``total_*`` (group total) and ``next_*`` for each sum column.

    ``counts`` must have one row per group and ``order_by`` value, which must not be null or NaN. It is read more
    than once, so it should be materialized. ``next_*`` is the following row's value, null in a group's last row.

    If a group has more than ``rows_per_bucket`` rows, the table is split into range buckets of up to that size.
    Each bucket is summed independently and then offset by the totals of the preceding buckets, so no task
    processes a whole group. Bucket boundaries affect only task skew, never the result.
    """
    direction = F.desc if descending else F.asc
    max_group_size, row_count = (
        counts.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if not row_count or max_group_size <= rows_per_bucket:
        return counts.withColumns(_window_sums(keys, direction(order_by), sum_columns))

    bucketed = _with_range_bucket(counts, order_by, row_count, rows_per_bucket)
    bucket_keys = ["slice", *keys]
    first_by = F.max_by if descending else F.min_by
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        *(first_by(name, order_by).alias(f"first_{name}") for name in sum_columns),
    )

    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(direction("slice"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"before_{name}"
            )
            for name in sum_columns
        ),
        *(
            F.sum(name).over(group_window).alias(f"total_{name}")
            for name in sum_columns
        ),
        *(
            F.lead(f"first_{name}").over(ordered_window).alias(f"after_{name}")
            for name in sum_columns
        ),
    )

    total_columns = [f"total_{name}" for name in sum_columns]
    local_sums = bucketed.withColumns(
        _window_sums(bucket_keys, direction(order_by), sum_columns)
    ).drop(*total_columns)
    return null_safe_join(
        local_sums, broadcast_if_small(materialize(bucket_offsets)), bucket_keys
    ).select(
        *counts.columns,
        *(
            (F.col(f"before_{name}") + F.col(f"running_{name}")).alias(
                f"running_{name}"
            )
            for name in sum_columns
        ),
        *total_columns,
        *(
            F.coalesce(f"next_{name}", f"after_{name}").alias(f"next_{name}")
            for name in sum_columns
        ),
    )


def _window_sums(
    keys: Sequence[str], order_by: Column, sum_columns: Sequence[str]
) -> dict[str, Column]:
    ordered_window = Window.partitionBy(*keys).orderBy(order_by)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            f"running_{name}": F.sum(name).over(cumulative_window)
            for name in sum_columns
        },
        **{f"total_{name}": F.sum(name).over(unbounded_window) for name in sum_columns},
        **{f"next_{name}": F.lead(name).over(ordered_window) for name in sum_columns},
    }


def _with_range_bucket(
    counts: DataFrame, order_by: str, row_count: int, rows_per_bucket: int
) -> DataFrame:
    """Add a range bucket id as ``slice``. Quantile boundaries keep buckets balanced even for clustered values."""
    cores = counts.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(
        max(math.ceil(row_count / rows_per_bucket), MIN_BUCKETS_PER_CORE * cores),
        MAX_BUCKETS,
    )
    sample = counts.select(order_by).sample(
        min(1.0, SAMPLE_ROWS_PER_BUCKET * num_buckets / row_count), seed=0
    )
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        relativeError=0.1 / num_buckets,
        inputCol=order_by,
        outputCol="range_no",
    )
    bucketed = discretizer.fit(sample).transform(counts)
    return bucketed.select(
        *counts.columns, F.col("range_no").cast("int").alias("slice")
    )
