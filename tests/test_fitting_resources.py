"""Test the memory, disk and per-task resource usage of model fitting and cross-validation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from pulseframe.operators import logistic
from pulseframe.operators.logistic import Penalty, fit_penalties
from pulseframe.session import get_shared_folder

FEATURES = ["a", "b"]
PENALTIES = [Penalty(0.1, 0.0), Penalty(0.01, 0.0)]


@pytest.fixture
def examples(spark):
    """Return 3,000 synthetic training examples in a single partition."""
    return spark.range(3000, numPartitions=1).selectExpr(
        "id",
        *(f"xxhash64(id, '{name}') / 9e18 AS {name}" for name in FEATURES),
        "int(a - b / 2 > xxhash64(id) / 4e18) AS label",
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the concurrent fit count, input cache status and maximum rows per partition for each MLlib fit."""
    calls = []
    active_fits = []
    original_fit = LogisticRegression.fit

    def fit_spy(estimator, vectors):
        active_fits.append(estimator)
        calls.append(
            SimpleNamespace(
                running=len(active_fits),
                cached=vectors.is_cached,
                task_rows=max_partition_rows(vectors),
            )
        )
        try:
            return original_fit(estimator, vectors)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    return calls


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_fit_avoids_redundant_cache_and_cleans_up_scratch_tables(spark, examples, fits):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    tables_before = set(scratch_dir.glob("table-*"))
    fit_penalties(examples, FEATURES, "label", PENALTIES)
    assert [fit.cached for fit in fits] == [False, False]
    assert set(scratch_dir.glob("table-*")) == tables_before


def test_fit_reads_all_rows_with_bounded_partition_size(examples, fits, monkeypatch):
    (baseline,) = fit_penalties(examples, FEATURES, "label", PENALTIES[:1]).values()
    monkeypatch.setattr(logistic, "MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(logistic, "MAX_ROWS_PER_TASK", 100, raising=False)
    (repartitioned,) = fit_penalties(
        examples, FEATURES, "label", PENALTIES[:1]
    ).values()
    assert [fit.task_rows for fit in fits] == [3000, 100]
    assert repartitioned.class_sizes == baseline.class_sizes
    assert repartitioned.model.coefficients == pytest.approx(
        baseline.model.coefficients, abs=1e-9
    )


def test_vectors_are_built_once_for_all_penalties(examples, monkeypatch, capsys):
    original_fit = LogisticRegression.fit

    def fit_spy(estimator, vectors):
        vectors.explain()
        return original_fit(estimator, vectors)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    fit_penalties(examples, FEATURES, "label", PENALTIES)
    plans = capsys.readouterr().out
    assert plans.count("FileScan parquet") == 2 and "UDF" not in plans


def test_input_is_scanned_once_for_statistics_and_once_for_vectors(spark, examples):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fit_penalties(
        examples.mapInArrow(count_rows, examples.schema), FEATURES, "label", PENALTIES
    )
    assert rows_read.value == 2 * 3000
