"""Binary classifier evaluation: confusion counts, weighted metrics, and ROC and precision-recall curves.

Metrics and curves build on :func:`count_scores`, which aggregates scored rows into class counts per distinct score.
Each distinct score is a threshold: scores at or above it are predicted positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.numeric import percent
from pulseframe.functions.predictions import DECISION_THRESHOLD
from pulseframe.operators.joins import left_join_lookup
from pulseframe.operators.reshape import explode_rows, union_all
from pulseframe.operators.running_totals import running_totals
from pulseframe.session import materialize, write_scratch_table

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "roc_auc",
    "pr_auc",
)

MAX_BROADCAST_CUTS = 1_000_000


def _select_labelled_rows(
    df: DataFrame, score: Column, label: str, by: Sequence[str]
) -> DataFrame:
    """Select the ``by``, ``score`` and ``label`` columns of rows labelled 0 or 1."""
    scored = df.select(*by, score.alias("score"), F.col(label).alias("label"))
    return scored.where("label IN (0, 1)")


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    ]


def count_scores(
    df: DataFrame, score: Column, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return materialized ``positives`` and ``negatives`` counts per group and distinct ``score``.

    Rows with a null or NaN score, or a label other than 0 or 1, are excluded.
    """
    counts = (
        _select_labelled_rows(df, score, label, by)
        .groupBy(*by, "score")
        .agg(*_class_counts())
    )
    return write_scratch_table(counts).where("score IS NOT NULL AND NOT isnan(score)")


def count_score_ranges(
    df: DataFrame, score: Column, label: str, by: Sequence[str], num_cuts: int
) -> DataFrame:
    """Count classes like :func:`count_scores`, binning each group's scores at about ``num_cuts`` cut points.

    All rows are counted, but only sketches and bin counts are shuffled. The cut points are per-class quantiles,
    so no bin holds a large fraction of either class, even a rare one. A score equal to a cut point gets its own
    bin, which keeps heavily tied scores and the maximum score exact.
    """
    scored = _select_labelled_rows(df, score, label, by).where(
        "score IS NOT NULL AND NOT isnan(score)"
    )
    steps = num_cuts // 2
    quantiles = ", ".join(f"{step / steps}D" for step in range(steps + 1))
    class_cuts = scored.groupBy(*by, "label").agg(
        F.expr(
            f"array_append(percentile_approx(score, array({quantiles}), {4 * steps}), max(score)) AS cuts"
        )
    )
    group_cuts = class_cuts.groupBy(*by).agg(
        F.expr("sort_array(array_distinct(flatten(collect_list(cuts)))) AS cuts")
    )

    # Binary search for the number of cut points below the score, using one projection per step.
    binned = left_join_lookup(
        scored,
        materialize(group_cuts),
        by,
        max_broadcast=MAX_BROADCAST_CUTS // num_cuts,
    )
    binned = binned.withColumn("below", F.lit(0))
    for bit in reversed(range((2 * steps + 4).bit_length())):
        binned = binned.withColumn(
            "below",
            F.expr(f"below + IF(get(cuts, below + {2**bit - 1}) < score, {2**bit}, 0)"),
        )

    grouped = binned.groupBy(*by, "below", F.expr("get(cuts, below) = score AS on_cut"))
    return materialize(
        grouped.agg(F.min("score").alias("score"), *_class_counts()).drop(
            "below", "on_cut"
        )
    )


def _cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = running_totals(
        counts, by, "score", ["positives", "negatives"], descending=True
    )
    return totals.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )


def _curve_origins(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's curve origin: the point above all thresholds, where no row is predicted positive."""
    totals = counts.groupBy(*by).agg(
        F.sum("positives").alias("total_positives"),
        F.sum("negatives").alias("total_negatives"),
    )
    return totals.withColumns({"tp": F.expr("0L"), "fp": F.expr("0L")})


def roc_points(
    counts: DataFrame, by: Sequence[str] = (), drop_redundant: bool = True
) -> DataFrame:
    """Return the ROC curve as ``tp``, ``fp``, ``threshold``, ``tpr`` and ``fpr``. The origin has a null threshold.

    An interior point is redundant if its ``tp`` and ``fp`` increments equal those of the next point.
    """
    points = _cumulative_counts(counts, by)
    if drop_redundant:
        is_max_score = F.expr("tp + fp = positives + negatives")
        points = points.where(
            is_max_score
            | ~F.expr("next_positives <=> positives AND next_negatives <=> negatives")
        )
    return union_all([points, _curve_origins(counts, by)]).select(
        *by,
        "tp",
        "fp",
        F.col("score").alias("threshold"),
        F.try_divide("tp", "total_positives").alias("tpr"),
        F.try_divide("fp", "total_negatives").alias("fpr"),
    )


def precision_recall_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the precision-recall curve. The endpoint at recall 0 and precision 1 has a null threshold."""
    return union_all(
        [_cumulative_counts(counts, by), _curve_origins(counts, by)]
    ).select(
        *by,
        "tp",
        "fp",
        F.col("score").alias("threshold"),
        F.expr("IF(score IS NULL, 1D, tp / (tp + fp)) AS precision"),
        F.expr("IF(score IS NULL, 0D, try_divide(tp, total_positives)) AS recall"),
    )


def classification_metrics(
    counts: DataFrame, by: Sequence[str] = (), cutoff: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute class sizes, the number of ``thresholds``, confusion counts at ``cutoff`` and all ``METRICS`` per group.

    AUCs use the trapezoidal rule and are null when a class is absent. ``pr_auc`` starts at the precision of the
    highest threshold and ``pr_auc_from_one`` at precision 1. The previous curve point is derived from each
    threshold's own counts, which avoids a second sort.
    """
    precision = "tp / (tp + fp)"
    previous_precision = "try_divide(tp - positives, tp + fp - positives - negatives)"

    def build_auc(area: str, total: str) -> Column:
        return F.expr(
            f"IF(sum(positives) > 0 AND sum(negatives) > 0, try_divide(sum({area}), {total}), NULL)"
        )

    def build_pr_auc(initial_precision: str) -> Column:
        height = (
            f"({precision} + coalesce({previous_precision}, {initial_precision})) / 2"
        )
        return build_auc(f"positives * {height}", "sum(positives)")

    def count_cell(actual: int, predicted: int) -> Column:
        count_col = "positives" if actual else "negatives"
        return F.expr(
            f"coalesce(sum({count_col}) FILTER (WHERE int(score > {cutoff!r}D) = {predicted}), 0)"
        )

    totals = (
        _cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("thresholds"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            *(
                count_cell(*classes).alias(cell)
                for cell, classes in CONFUSION_CELLS.items()
            ),
            build_auc(
                "negatives * (tp - positives / 2)",
                "double(sum(positives)) * sum(negatives)",
            ).alias("roc_auc"),
            build_pr_auc(precision).alias("pr_auc"),
            build_pr_auc("1D").alias("pr_auc_from_one"),
        )
    )
    return totals.withColumns({"accuracy": accuracy(), **_weighted_metrics()})


def accuracy() -> Column:
    """Return the accuracy from a row's confusion counts, or null if they are all 0."""
    return F.expr("try_divide(tn + tp, tn + fp + fn + tp)")


def _class_metrics(tp: Column, fn: Column, fp: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class, treating 0/0 as 0."""
    ratios = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fn + fp),
    }
    return {name: F.zeroifnull(F.try_divide(*ratio)) for name, ratio in ratios.items()}


def _weighted_metrics() -> dict[str, Column]:
    """Return precision, recall and F1 averaged over both classes, weighted by support."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    positive = _class_metrics(tp, fn, fp)
    negative = _class_metrics(tn, fp, fn)
    return {
        f"weighted_{name}": F.try_divide(
            (tp + fn) * positive[name] + (tn + fp) * negative[name], tn + fp + fn + tp
        )
        for name in positive
    }


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions that count the rows in each of the four ``CONFUSION_CELLS``."""
    return [
        F.count_if((actual == label) & (predicted == pred)).alias(cell)
        for cell, (label, pred) in CONFUSION_CELLS.items()
    ]


def confusion_table(
    df: DataFrame, actual: Column, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each confusion cell's ``row_count`` and ``percent``, as four rows per group that has labelled data."""
    counts = (
        df.where(actual.isin(0, 1))
        .groupBy(*by)
        .agg(*confusion_counts(actual, predicted))
    )
    total = F.expr(" + ".join(CONFUSION_CELLS))
    cells = (
        {
            "actual": label,
            "predicted": pred,
            "cell": cell,
            "row_count": F.col(cell),
            "percent": percent(cell, total),
        }
        for cell, (label, pred) in CONFUSION_CELLS.items()
    )
    return counts.select(*by, explode_rows(cells))
