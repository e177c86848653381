"""Regularized logistic regression on standardized features: model parameters, scoring and MLlib training."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.scaling import Scaling, fit_scaling_with_aggregates
from pulseframe.operators.splitting import is_drawn
from pulseframe.operators.warm_starts import refine_starts
from pulseframe.session import (
    cache_capacity_bytes,
    map_concurrently,
    scratch_scope,
    write_chunked_scratch_table,
)

# Most fits converge in 10 to 100 iterations. A weak L1 penalty with correlated features and few rows needs
# more to bring the objective within 1e-4 of its minimum.
MAX_ITERATIONS = 400
TOLERANCE = 1e-5

# Every iteration is a Spark job. Below this row count, task startup overhead exceeds the processing time.
MIN_ROWS_PER_TASK = 50_000
# A task caches its rows as one block and reads the whole block in every iteration.
MAX_ROWS_PER_TASK = 1_000_000

# MLlib caches a separate copy of the training data for each running fit. Copies that exceed memory spill to disk and
# are reread in every iteration, so their combined size is limited to this fraction of the cache capacity.
CONCURRENT_FITS = 16
CACHE_FRACTION = 0.8

# Most iterations only bring a fit near its minimum. For large tables, replace those with a fit on a sample and a few
# full scans shared by all penalties, then warm-start the full fit from the result. The objective and tolerance do not
# depend on the starting point.
WARM_START_ROWS = 1_000_000
WARM_START_SHARE = 0.03
WARM_START_ITERATIONS = 10
# Warm starts are refined on the full data, so a larger sample would not reduce the number of scans.
MAX_SHARE_ROWS = 100_000

# With a single class, the optimal intercept is infinite. This value gives the same probability to double precision.
SATURATED_LOG_ODDS = 40.0


class Penalty(NamedTuple):
    """The penalty ``reg_param * (elastic_net * sum(|w|) + (1 - elastic_net) * sum(w^2) / 2)`` on scaled weights."""

    reg_param: float
    elastic_net: float


@dataclass(frozen=True)
class LogisticModel:
    """The fitted parameters needed for scoring. The coefficients are on the standardized scale.

    Scoring is a single arithmetic expression, so it needs no join or UDF and also works on streaming DataFrames.
    """

    scaling: Scaling
    coefficients: tuple[float, ...]
    intercept: float
    penalty: Penalty

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in order."""
        return self.scaling.features

    def terms(self) -> list[tuple[str, float, float]]:
        """Return the name, mean and weight (log-odds per unscaled unit) of each feature with nonzero variance."""
        parameters = zip(
            self.features,
            self.scaling.means,
            self.scaling.stds,
            self.coefficients,
            strict=True,
        )
        return [
            (name, mean, coefficient / std)
            for name, mean, std, coefficient in parameters
            if std
        ]

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        terms = (
            (name, f"{mean!r}D", f"{weight!r}D") for name, mean, weight in self.terms()
        )
        return logistic(_log_odds(terms, f"{self.intercept!r}D"))


def _log_odds(terms: Iterable[tuple[str, str, str]], intercept: str) -> Column:
    """Build the log-odds from (feature, mean, weight) SQL terms. Shared by all scorers for consistent rounding."""
    return F.expr(
        " + ".join(
            [
                *(f"({name} - ({mean})) * {weight}" for name, mean, weight in terms),
                intercept,
            ]
        )
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


class WeightTable(NamedTuple):
    """Represents models as rows of means and weights over shared ``features``, so one expression can apply any model."""

    features: Sequence[str]

    @property
    def schema(self) -> str:
        """The DDL schema of a :meth:`row`."""
        fields = (
            f"mean_of_{name} double, weight_of_{name} double" for name in self.features
        )
        return ", ".join([*fields, "intercept double"])

    def row(self, model: LogisticModel) -> list[float]:
        """Return a model's means, weights and intercept, with zeros for features it does not use."""
        terms = {name: (mean, weight) for name, mean, weight in model.terms()}
        return [
            *(value for name in self.features for value in terms.get(name, (0.0, 0.0))),
            model.intercept,
        ]

    def log_odds(self) -> Column:
        """Return the log-odds for feature rows joined to a model's :meth:`row`."""
        return _log_odds(
            ((name, f"mean_of_{name}", f"weight_of_{name}") for name in self.features),
            "intercept",
        )


class FitResult(NamedTuple):
    """A fitted model with its training row count per class and training objective (mean log loss plus penalty)."""

    model: LogisticModel
    class_sizes: tuple[int, int]
    objective: float


def _class_counts(label: str) -> list[Column]:
    return [F.count_if(F.col(label) == value) for value in (0, 1)]


class _TrainingSet(NamedTuple):
    """Labelled, standardized feature ``vectors`` with their class sizes and scaling parameters."""

    class_sizes: tuple[int, int]
    scaling: Scaling
    vectors: DataFrame

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], label: str) -> "_TrainingSet":
        scaling, class_sizes = fit_scaling_with_aggregates(
            df, features, _class_counts(label)
        )
        if not all(map(math.isfinite, scaling.means + scaling.stds)):
            raise ValueError("The examples have features that aren't finite")
        metadata = {"ml_attr": {"num_attrs": len(features)}}
        vector = array_to_vector(scaling.as_array()).alias(
            "features", metadata=metadata
        )
        in_sample = is_drawn(
            features, min(WARM_START_SHARE, MAX_SHARE_ROWS / max(sum(class_sizes), 1))
        ).alias("drawn")
        return cls(
            class_sizes,
            scaling,
            df.select(F.col(label).alias("label"), vector, in_sample),
        )

    @classmethod
    def counted(cls, scaling: Scaling, vectors: DataFrame) -> "_TrainingSet":
        return cls(
            tuple(vectors.agg(*_class_counts("label")).first()), scaling, vectors
        )

    def stored(self) -> "_TrainingSet":
        """Materialize the vectors in a scratch table to avoid recomputing them, since every fit reads them twice."""
        num_tasks = max(math.ceil(sum(self.class_sizes) / MIN_ROWS_PER_TASK), 1)
        return self._replace(
            vectors=write_chunked_scratch_table(
                self.vectors, MAX_ROWS_PER_TASK
            ).coalesce(num_tasks)
        )

    def share(self) -> "_TrainingSet":
        """Materialize the warm-start sample (rows flagged ``drawn``), keeping the full training set's scaling."""
        return self.counted(self.scaling, self.vectors.where("drawn")).stored()

    @property
    def bytes_per_fit(self) -> int:
        """The size of MLlib's cached copy of the data: per row, one double per feature and one for the label."""
        return 8 * (len(self.scaling.features) + 1) * sum(self.class_sizes)

    @property
    def featureless_loss(self) -> float:
        """The objective of the optimal intercept-only model, which is MLlib's default starting point."""
        class_priors = [size / sum(self.class_sizes) for size in self.class_sizes]
        return -sum(prior * math.log(prior) for prior in class_priors)

    def starting_point(self, penalty: Penalty) -> np.ndarray:
        """Estimate the intercept and coefficients on a :meth:`share` sample, penalized on the full set's scale."""
        fitted = (
            _build_estimator(penalty)
            .setStandardization(False)
            .setMaxIter(WARM_START_ITERATIONS)
            .fit(self.vectors)
        )
        return np.r_[fitted.intercept, fitted.coefficients.toArray()]

    def fit(self, penalty: Penalty, start: np.ndarray | None = None) -> FitResult:
        if not all(self.class_sizes):
            zeros = (0.0,) * len(self.scaling.features)
            intercept = (
                SATURATED_LOG_ODDS if self.class_sizes[1] else -SATURATED_LOG_ODDS
            )
            return FitResult(
                LogisticModel(self.scaling, zeros, intercept, penalty),
                self.class_sizes,
                0.0,
            )
        fitted = _build_estimator(penalty, start).fit(self.vectors)
        objectives = fitted.summary.objectiveHistory
        # The tolerance is relative to the initial objective, so a poor warm start would loosen it.
        if start is not None and objectives[0] > self.featureless_loss * (
            1 + TOLERANCE
        ):
            return self.fit(penalty)
        model = LogisticModel(
            self.scaling,
            tuple(fitted.coefficients.toArray().tolist()),
            fitted.intercept,
            penalty,
        )
        return FitResult(model, self.class_sizes, objectives[-1])


def _build_estimator(
    penalty: Penalty, start: np.ndarray | None = None
) -> LogisticRegression:
    estimator = LogisticRegression(maxIter=MAX_ITERATIONS, tol=TOLERANCE)
    if start is not None:
        # PySpark has no wrapper for this constructor or this setter.
        model_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
        model = estimator._new_java_obj(
            model_class, estimator.uid, Vectors.dense(start[1:]), float(start[0])
        )
        estimator._java_obj.setInitialModel(model)
    return estimator.setRegParam(penalty.reg_param).setElasticNetParam(
        penalty.elastic_net
    )


def _max_concurrent_fits(spark: SparkSession, sets: Iterable[_TrainingSet]) -> int:
    """Return the maximum number of concurrent fits, given the cache capacity and the largest training set."""
    capacity = (
        CACHE_FRACTION
        * cache_capacity_bytes(spark)
        / max([1, *(dataset.bytes_per_fit for dataset in sets)])
    )
    return min(max(int(capacity), 1), CONCURRENT_FITS)


def _fit_batch(
    spark: SparkSession, sets: Mapping[int, _TrainingSet], penalties: Sequence[Penalty]
) -> dict[tuple[Penalty, int], FitResult]:
    """Fit a model per penalty and training set, materializing the sets only for the duration of the call."""
    with scratch_scope(spark):
        stored = dict(
            zip(sets, map_concurrently(spark, _TrainingSet.stored, sets.values()))
        )
        large_indices = [
            index
            for index, dataset in sets.items()
            if sum(dataset.class_sizes) >= WARM_START_ROWS
        ]
        samples = dict(
            zip(
                large_indices,
                map_concurrently(
                    spark, lambda index: stored[index].share(), large_indices
                ),
            )
        )

        def run_fits(
            datasets: Mapping[int, _TrainingSet],
            fit_fn: Callable[[Penalty, int], object],
        ) -> dict:
            jobs = list(product(penalties, datasets))
            parallelism = _max_concurrent_fits(spark, datasets.values())
            return dict(
                zip(
                    jobs,
                    map_concurrently(
                        spark, lambda job: fit_fn(*job), jobs, parallelism
                    ),
                )
            )

        two_class_samples = {
            index: sample
            for index, sample in samples.items()
            if all(sample.class_sizes)
        }
        estimates = run_fits(
            two_class_samples,
            lambda penalty, index: two_class_samples[index].starting_point(penalty),
        )

        def refine_estimates(index: int) -> dict[Penalty, np.ndarray]:
            estimates_by_penalty = {
                penalty: estimates[penalty, index] for penalty in penalties
            }
            return refine_starts(
                stored[index].vectors,
                estimates_by_penalty,
                stored[index].featureless_loss,
            )

        starts = dict(
            zip(
                two_class_samples,
                map_concurrently(spark, refine_estimates, two_class_samples),
            )
        )
        return run_fits(
            stored,
            lambda penalty, index: stored[index].fit(
                penalty, starts.get(index, {}).get(penalty)
            ),
        )


def fit_penalties_per_table(
    tables: Sequence[DataFrame],
    features: Sequence[str],
    label: str,
    penalties: Sequence[Penalty],
) -> list[dict[Penalty, FitResult]]:
    """Fit one model per penalty on each table, reusing one Parquet copy per table. Empty tables produce no fits.

    Each table must have 0/1 labels and no missing features, and is standardized independently. Tables are read more
    than once, so their sources should be materialized. The number of concurrent fits is limited by executor memory,
    with a minimum of one. Tables are stored in batches of the same size, and each batch shares one job queue. Weak
    penalties need the most iterations, so they are scheduled first and the rest run alongside them.
    """
    spark = tables[0].sparkSession
    sorted_penalties = sorted(
        penalties, key=lambda penalty: (penalty.reg_param, -penalty.elastic_net)
    )
    sets = map_concurrently(
        spark, lambda df: _TrainingSet.of(df, features, label), tables
    )
    non_empty = [
        index for index, dataset in enumerate(sets) if any(dataset.class_sizes)
    ]
    fits, batch_size = {}, _max_concurrent_fits(spark, sets)
    for offset in range(0, len(non_empty), batch_size):
        batch = {
            index: sets[index] for index in non_empty[offset : offset + batch_size]
        }
        fits |= _fit_batch(spark, batch, sorted_penalties)
    return [
        {penalty: fits[penalty, index] for penalty in penalties if index in non_empty}
        for index in range(len(sets))
    ]


def fit_penalties(
    df: DataFrame, features: Sequence[str], label: str, penalties: Sequence[Penalty]
) -> dict[Penalty, FitResult]:
    """Fit one model per penalty on a single table. See :func:`fit_penalties_per_table`."""
    return fit_penalties_per_table([df], features, label, penalties)[0]


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, penalty: Penalty
) -> LogisticModel:
    """Fit a single model with the given penalty. See :func:`fit_penalties`."""
    fits = fit_penalties(df, features, label, [penalty])
    if not fits:
        raise ValueError("There are no examples to fit a model on")
    return fits[penalty].model
