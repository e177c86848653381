"""Feature engineering for the eleven model inputs.

There are two encoding modes. Training fits an :class:`Encoding`: clipping fences and an index per category label.
Models without one are served with fixed ordinal bins and no clipping. The last four of the 17 features
have different meanings in each mode, so a model must be served with the mode that it expects.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions import clinical
from pulseframe.functions.numeric import double_array, percent
from pulseframe.operators.frequencies import Frequencies
from pulseframe.operators.indexing import fit_labels, label_index
from pulseframe.operators.outliers import (
    UNBOUNDED_FENCE,
    Fence,
    clip,
    fit_fences,
    fit_group_fences,
)
from pulseframe.operators.reshape import (
    constant_rows,
    fill_missing_rows,
    with_computed_columns,
)
from pulseframe.operators.validation import passes_checks, present
from pulseframe.schema import (
    ALL_FEATURES,
    BASIC_FEATURES,
    CATEGORIES,
    CATEGORY_INDEXES,
    CODES,
    INPUTS,
    LABEL,
    MEASURES,
)
from pulseframe.session import write_scratch_table

logger = logging.getLogger(__name__)

# Absolute tolerance for comparing feature values.
EQUALITY_TOLERANCE = 1e-9

# Split and fold assignment uses columns unaffected by clipping, and never the label. Including age distributes
# records with a missing or reused id across splits.
SAMPLING_KEY = ("id", "age")


def with_derived_measures(inputs: DataFrame) -> DataFrame:
    """Add ``bmi`` and ``pulse_pressure``, which complete the 13 basic features."""
    return inputs.withColumns(
        {"bmi": clinical.bmi(), "pulse_pressure": clinical.pulse_pressure()}
    )


def with_categories(inputs: DataFrame) -> DataFrame:
    """Add the derived measures and the blood pressure, age and BMI categories."""
    return with_derived_measures(inputs).withColumns(
        {
            "bp_category": clinical.bp_category(),
            "age_group": clinical.age_group(),
            "bmi_category": clinical.bmi_category(),
        }
    )


def with_serving_features(inputs: DataFrame) -> DataFrame:
    """Add the six engineered features using fixed bins. In this mode, ``risk_score`` is the lifestyle score."""
    serving_columns = {
        **clinical.serving_indexes(),
        "risk_score": clinical.lifestyle_score(),
    }
    return with_derived_measures(inputs).withColumns(serving_columns)


def filter_complete(records_df: DataFrame) -> DataFrame:
    """Filter plausible records to those with no null codes, so that every feature can be computed."""
    return records_df.dropna(subset=list(CODES))


def has_indexes(features: Sequence[str] = ALL_FEATURES) -> Column:
    """Return whether every category index in ``features`` is non-null, meaning the row has no unseen labels."""
    return passes_checks(
        present(index) for index in CATEGORY_INDEXES if index in features
    )


def fit_and_clip_outliers(clean_df: DataFrame) -> DataFrame:
    """Fit IQR fences on the clean records and clip their five measures to those fences."""
    materialized_df = write_scratch_table(clean_df)
    return clip(materialized_df, fit_measure_fences(materialized_df))


def fit_measure_fences(clean_df: DataFrame) -> dict[str, Fence]:
    """Compute the IQR fences of the five measures."""
    return fit_fences(Frequencies.of(clean_df, MEASURES), MEASURES)


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing parameters: each measure's fence and each category's labels in index order."""

    fences: Mapping[str, Fence]
    labels: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(cls, clean_df: DataFrame) -> Encoding:
        """Fit an encoding on clean records in two scans, including records with missing codes or labels."""
        fences = fit_measure_fences(clean_df)
        labels = fit_labels(with_categories(clip(clean_df, fences)), CATEGORIES)
        return cls(fences, {name: labels.get((name,), ()) for name in CATEGORIES})

    def apply(self, inputs: DataFrame) -> DataFrame:
        """Clip the measures and add the categories and all features. Unseen labels get a null index."""
        labels = {
            name: F.lit(list(known_labels)).cast("array<string>")
            for name, known_labels in self.labels.items()
        }
        return _encode(inputs, self.fences, labels)

    def to_document(self) -> dict:
        """Serialize the encoding to a JSON-compatible dict."""
        return {
            "fences": {name: fence._asdict() for name, fence in self.fences.items()},
            "labels": dict(self.labels),
        }

    @classmethod
    def from_document(cls, document: Mapping) -> Encoding:
        """Deserialize an encoding from the output of :meth:`to_document`."""
        return cls(
            {name: Fence(**bounds) for name, bounds in document["fences"].items()},
            {name: tuple(labels) for name, labels in document["labels"].items()},
        )


def _encode(
    inputs: DataFrame, fences: Mapping[str, Fence], labels: Mapping[str, Column]
) -> DataFrame:
    indexes = {
        index: label_index(F.col(name), labels[name])
        for name, index in zip(CATEGORIES, CATEGORY_INDEXES)
    }
    return with_computed_columns(
        with_categories(clip(inputs, fences)),
        risk_score=clinical.risk_score(),
        **indexes,
    )


def fit_fold_encodings(clean_df: DataFrame, num_folds: int) -> list[Encoding]:
    """Fit one encoding per ``fold`` value with that fold held out, followed by one on all records.

    All encodings share the same two scans.
    """
    versions = range(num_folds + 1)
    other_versions = F.explode(F.array_remove(F.lit(list(versions)), F.col("fold")))
    frequencies = Frequencies.of(clean_df, MEASURES, by=["fold"]).regroup(
        "measure", "version", version=other_versions
    )
    fences = fit_group_fences(frequencies)
    partial_encodings = [
        Encoding(
            {name: fences.get((name, version), UNBOUNDED_FENCE) for name in MEASURES},
            {},
        )
        for version in versions
    ]
    labels = fit_labels(
        apply_encodings(clean_df, partial_encodings).where("fold != version"),
        CATEGORIES,
        by=["version"],
    )
    return [
        replace(
            encoding,
            labels={name: labels.get((name, version), ()) for name in CATEGORIES},
        )
        for version, encoding in enumerate(partial_encodings)
    ]


def apply_encodings(inputs: DataFrame, encodings: Sequence[Encoding]) -> DataFrame:
    """Encode each row once per encoding in a single scan. ``version`` is the encoding's index in ``encodings``.

    Unseen labels get the encoding's next unused index, so every complete row has all features.
    """
    fence_fields = ", ".join(
        f"{name}: struct<lower: double, upper: double>" for name in MEASURES
    )
    label_fields = ", ".join(f"{name}: array<string>" for name in CATEGORIES)
    encoding_rows = constant_rows(
        (
            (version, *encoding.to_document().values())
            for version, encoding in enumerate(encodings)
        ),
        f"version int, fences struct<{fence_fields}>, labels struct<{label_fields}>",
    )
    fences = {
        name: Fence(F.col(f"fences.{name}.lower"), F.col(f"fences.{name}.upper"))
        for name in MEASURES
    }
    labels = {name: F.col(f"labels.{name}") for name in CATEGORIES}
    indexes = {
        index: F.coalesce(index, F.size(labels[name]))
        for name, index in zip(CATEGORIES, CATEGORY_INDEXES)
    }
    return (
        _encode(inputs.select("*", encoding_rows), fences, labels)
        .withColumns(indexes)
        .drop("fences", "labels")
    )


@dataclass(frozen=True)
class FeatureTable:
    """Rows with complete ``features``, their fitted encoding (if any), and the ``key`` for assigning splits and folds."""

    rows: DataFrame
    features: tuple[str, ...]
    encoding: Encoding | None = None
    key: tuple[str, ...] = SAMPLING_KEY

    @classmethod
    def encoded(cls, clean_df: DataFrame) -> FeatureTable:
        """Fit an encoding on clean records and compute all 17 features."""
        materialized_df = write_scratch_table(clean_df)
        encoding = Encoding.fit(materialized_df)
        return cls(
            encoding.apply(filter_complete(materialized_df)), ALL_FEATURES, encoding
        )

    @classmethod
    def basic(cls, records_df: DataFrame) -> FeatureTable:
        """Compute the 13 basic features, which need no fitting, for plausible records."""
        return cls(with_derived_measures(filter_complete(records_df)), BASIC_FEATURES)

    @classmethod
    def stored(
        cls, processed_df: DataFrame, encoding: Encoding | None = None
    ) -> FeatureTable:
        """Use a table's existing feature columns: all 17 if present, otherwise the basic 13.

        Drops stored feature vectors and any rows with a null or non-finite feature.
        """
        missing_columns = [
            name for name in (*ALL_FEATURES, LABEL) if name not in processed_df.columns
        ]
        if set(missing_columns) & {*BASIC_FEATURES, LABEL}:
            raise ValueError(f"The processed table lacks {', '.join(missing_columns)}")
        if missing_columns:
            logger.warning(
                "The processed table lacks %s, so only the basic features are used",
                ", ".join(missing_columns),
            )
        features = BASIC_FEATURES if missing_columns else ALL_FEATURES
        numeric_df = processed_df.drop("features", "scaled_features").withColumns(
            {name: F.col(name).cast("double") for name in features}
        )
        finite_df = numeric_df.where(
            " AND ".join(f"abs({name}) < double('inf')" for name in features)
        )
        key = tuple(name for name in SAMPLING_KEY if name in processed_df.columns)
        return cls(
            finite_df,
            features,
            encoding,
            key if key == SAMPLING_KEY else (*key, *INPUTS),
        )


def compare_encodings(inputs: DataFrame, encoding: Encoding) -> DataFrame:
    """Measure per-feature training-serving skew between the fitted encoding and the fixed bins on complete inputs."""
    serving_df = with_serving_features(inputs).select(
        *INPUTS, double_array(ALL_FEATURES).alias("served")
    )
    comparison_df = encoding.apply(serving_df).select(
        "served", F.posexplode(double_array(ALL_FEATURES)).alias("place", "trained")
    )
    serving_value = F.col("served")[F.col("place")]
    abs_diff = F.abs(F.col("trained") - serving_value)
    stats_df = comparison_df.groupBy("place").agg(
        F.count("*").alias("row_count"),
        F.count_if(abs_diff > EQUALITY_TOLERANCE).alias("differing"),
        F.avg("trained").alias("mean_training"),
        F.avg(serving_value).alias("mean_serving"),
        F.max(abs_diff).alias("max_abs_difference"),
    )
    feature_stats_df = stats_df.withColumn(
        "feature", F.lit(list(ALL_FEATURES))[F.col("place")]
    )
    return fill_missing_rows(
        feature_stats_df, "feature", ALL_FEATURES, zeros=["row_count", "differing"]
    ).select(
        "feature",
        "row_count",
        "differing",
        percent("differing", "row_count").alias("percent"),
        "mean_training",
        "mean_serving",
        "max_abs_difference",
    )
