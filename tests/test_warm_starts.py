"""Tests for warm-starting fits on large tables from a model trained on a sample of the rows."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from pulseframe.operators import logistic
from pulseframe.operators.logistic import Penalty, fit_penalties
from tests import brute_force

FEATURES = ["high", "low", "gap", "noise", "flat"]
NUM_ROWS = 6000
PENALTY = Penalty(0.1, 0.5)


@pytest.fixture(autouse=True)
def large_tables(monkeypatch):
    """Lower the warm-start threshold to 1,000 rows and set the sample fraction to 0.3."""
    monkeypatch.setattr(logistic, "WARM_START_ROWS", 1000, raising=False)
    monkeypatch.setattr(logistic, "WARM_START_SHARE", 0.3, raising=False)


@pytest.fixture(scope="module")
def examples():
    """Synthetic training data with a collinear feature, an uninformative one and a constant one."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(NUM_ROWS),
            "low": rng.normal(80, 9, NUM_ROWS),
            "gap": rng.normal(45, 10, NUM_ROWS),
        }
    )
    pdf["high"], pdf["noise"], pdf["flat"] = (
        pdf.low + pdf.gap,
        rng.normal(size=NUM_ROWS),
        0.1,
    )
    pdf["label"] = (rng.logistic(size=NUM_ROWS) < (pdf.high - 130) / 12).astype(int)
    return pdf


@pytest.fixture
def runs(monkeypatch):
    """Record the row count (``rows``) and full objective history (``objectives``) of each MLlib fit."""
    fit_calls = []
    original_fit = LogisticRegression.fit

    def record_fit(estimator, vectors_df):
        model = original_fit(estimator, vectors_df)
        fit_calls.append(
            SimpleNamespace(
                rows=vectors_df.count(), objectives=model.summary.objectiveHistory
            )
        )
        return model

    monkeypatch.setattr(LogisticRegression, "fit", record_fit)
    return fit_calls


def fit_model(spark, pdf):
    return fit_penalties(spark.createDataFrame(pdf), FEATURES, "label", [PENALTY])[
        PENALTY
    ]


def compute_min_objective(pdf):
    return brute_force.min_objective(
        brute_force.standardize(pdf[FEATURES].values), pdf.label.values, *PENALTY
    )


def test_warm_start_reaches_same_minimum_in_fewer_iterations(
    spark, examples, runs, monkeypatch
):
    warm_fit = fit_model(spark, examples)
    monkeypatch.setattr(logistic, "WARM_START_ROWS", NUM_ROWS + 1)
    cold_fit = fit_model(spark, examples)
    warm_iterations, cold_iterations = (
        len(run.objectives) for run in runs if run.rows == NUM_ROWS
    )
    assert warm_iterations < cold_iterations
    assert warm_fit.class_sizes == cold_fit.class_sizes
    assert warm_fit.objective == pytest.approx(cold_fit.objective, abs=1e-8)
    assert warm_fit.model.coefficients == pytest.approx(
        cold_fit.model.coefficients, abs=1e-3
    )


def test_warm_start_is_skipped_when_sample_lacks_minority_class(
    spark, examples, runs, monkeypatch
):
    monkeypatch.setattr(logistic, "WARM_START_SHARE", 0.002)
    pdf = examples.assign(label=(examples.id == 7).astype(int))
    model = fit_model(spark, pdf).model
    assert model.intercept == pytest.approx(-np.log(NUM_ROWS - 1)) and not any(
        model.coefficients
    )
    assert [run.rows for run in runs] == [NUM_ROWS]


def test_poor_warm_start_falls_back_to_cold_start(spark, examples, runs, monkeypatch):
    def flip_labels(training_set):
        return training_set.counted(
            training_set.scaling,
            training_set.vectors.withColumn("label", 1 - F.col("label")),
        )

    monkeypatch.setattr(logistic._TrainingSet, "share", flip_labels, raising=False)
    assert fit_model(spark, examples).objective == pytest.approx(
        compute_min_objective(examples), abs=1e-6
    )
    _, warm_run, cold_run = runs
    assert warm_run.objectives[0] > cold_run.objectives[0]


def test_each_penalty_starts_near_minimum_and_converges_on_full_data(
    spark, examples, runs
):
    z = brute_force.standardize(examples[FEATURES].to_numpy())
    labels = examples.label.to_numpy()
    penalties = [Penalty(0.001, 0.0), Penalty(0.1, 0.5), Penalty(0.1, 1.0)]
    fits = fit_penalties(spark.createDataFrame(examples), FEATURES, "label", penalties)
    assert [
        run.objectives[0] - run.objectives[-1] < 0.01
        for run in runs
        if run.rows == NUM_ROWS
    ] == [True] * 3
    for penalty, (model, class_sizes, objective) in fits.items():
        weights, intercept = brute_force.minimize(z, labels, *penalty)
        recomputed_objective = brute_force.objective(
            z, labels, model.coefficients, model.intercept, *penalty
        )
        assert class_sizes == tuple(np.bincount(labels))
        assert objective == pytest.approx(recomputed_objective, abs=1e-10)
        assert (
            objective
            <= brute_force.objective(z, labels, weights, intercept, *penalty) + 1e-4
        )
        assert [weight == 0 for weight in model.coefficients] == (weights == 0).tolist()


def test_warm_start_sample_size_is_capped(spark, examples, runs, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_SHARE_ROWS", 300, raising=False)
    for pdf in (examples[: NUM_ROWS // 3], examples):
        assert fit_model(spark, pdf).objective == pytest.approx(
            compute_min_objective(pdf), abs=1e-8
        )
    assert [run.rows for run in runs] == [
        pytest.approx(300, abs=60),
        NUM_ROWS // 3,
        pytest.approx(300, abs=60),
        NUM_ROWS,
    ]
