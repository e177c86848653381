"""Tests for model fitting, splitting and evaluation against MLlib and brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from pulseframe.operators.evaluation import (
    classification_metrics,
    count_scores,
    roc_points,
)
from pulseframe.operators.reshape import create_small_table
from tests import brute_force

FEATURES = ["high", "low", "gap", "noise", "flat", "rare"]


@pytest.fixture(scope="module")
def examples():
    """Synthetic training data with a collinear feature, a constant one, and one that varies only in part 0."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(1500),
            "low": rng.normal(80, 9, 1500),
            "noise": rng.normal(size=1500),
        }
    )
    pdf["flat"] = 0.1
    pdf["high"] = pdf.low + rng.normal(45, 10, 1500)
    pdf["gap"], pdf["part"] = pdf.high - pdf.low, pdf.id % 3
    pdf["rare"] = np.where(pdf.id == 3, 2.0**31, 1.0)
    pdf["label"] = (rng.logistic(size=1500) < (pdf.high - 130) / 12).astype(int)
    return pdf


def compute_objective(model, pdf):
    z = brute_force.standardize(pdf[list(model.features)].to_numpy())
    return brute_force.objective(
        z, pdf.label.to_numpy(), model.coefficients, model.intercept, *model.penalty
    )


def test_metrics_with_tied_top_scores(spark):
    rows = [
        (1, 0.9),
        (0, 0.9),
        (1, 0.8),
        (1, 0.6),
        (0, 0.55),
        (1, 0.4),
        (0, 0.2),
        (0, 0.1),
        (None, 0.3),
        (1, None),
    ]
    counts_df = count_scores(
        create_small_table(spark, rows, "actual int, p double"), F.col("p"), "actual"
    )
    metrics = classification_metrics(counts_df).first()
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp, metrics.thresholds) == (
        2,
        2,
        1,
        3,
        7,
    )
    assert (metrics.roc_auc, metrics.pr_auc, metrics.pr_auc_from_one) == pytest.approx(
        (0.71875, 0.60625, 0.66875)
    )

    curve = roc_points(counts_df).orderBy("tp", "fp").toPandas()
    assert curve.threshold.tolist()[1:] == [0.9, 0.6, 0.55, 0.4, 0.1]
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(metrics.roc_auc)


def test_metrics_match_mllib_evaluators(spark):
    predictions_df = spark.range(2000).selectExpr(
        "pmod(xxhash64(id), 301) / 300 AS p",
        "double(pmod(xxhash64(-id), 100) / 100 < p) AS label",
        "double(p > 0.5) AS prediction",
    )
    metrics = classification_metrics(
        count_scores(predictions_df, F.col("p"), "label")
    ).first()
    for name, metric in {"roc_auc": "areaUnderROC", "pr_auc": "areaUnderPR"}.items():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="p", metricName=metric, numBins=0
        )
        assert metrics[name] == pytest.approx(evaluator.evaluate(predictions_df))
    weighted_metrics = {
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "f1",
    }
    for name, metric in {"accuracy": "accuracy", **weighted_metrics}.items():
        assert metrics[name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=metric).evaluate(
                predictions_df
            )
        )
