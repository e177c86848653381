"""Distribution drift metrics between a baseline table and a current table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.frequencies import Frequencies
from pulseframe.operators.reshape import union_all, fill_missing_rows
from pulseframe.operators.running_totals import running_totals
from pulseframe.session import materialize

SIDES = ("baseline", "current")


def compute_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return per-``feature`` row counts, means, counts of current values outside the baseline range, and KS distance.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between the two
    empirical CDFs. Comparison metrics are null if either side is empty. Null and NaN values are ignored.
    """
    tables = dict(zip(SIDES, (baseline, current)))
    combined = union_all(
        df.select(*columns, F.lit(side).alias("side")) for side, df in tables.items()
    )
    grouped = Frequencies.of(combined, columns, "feature", by=["side"]).table.groupBy(
        "feature", "value"
    )
    counts = grouped.agg(
        *(
            F.expr(f"sum(IF(side = '{side}', row_count, 0))").alias(side)
            for side in SIDES
        )
    )
    metrics = {
        "below_baseline": "sum(IF(running_baseline = 0, current, 0))",
        "above_baseline": "sum(IF(running_baseline - baseline = total_baseline, current, 0))",
        "ks_distance": f"max(abs({' - '.join(f'try_divide(running_{side}, total_{side})' for side in SIDES)}))",
    }
    report = (
        running_totals(materialize(counts), ["feature"], "value", SIDES)
        .groupBy("feature")
        .agg(
            *(F.sum(side).alias(f"{side}_rows") for side in SIDES),
            *(
                F.expr(f"try_divide(sum(value * {side}), sum({side})) AS {side}_mean")
                for side in SIDES
            ),
            *(
                F.expr(
                    f"IF(least(sum(baseline), sum(current)) > 0, {expr}, NULL) AS {name}"
                )
                for name, expr in metrics.items()
            ),
        )
    )
    return fill_missing_rows(
        report, "feature", columns, zeros=[f"{side}_rows" for side in SIDES]
    )
