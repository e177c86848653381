"""Score validated inputs and explain the predictions. Everything except the model comparisons is row-wise."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.clinical import lifestyle_score
from pulseframe.functions.explanations import explanation, risk_reasons
from pulseframe.functions.numeric import round_half_even
from pulseframe.functions.predictions import prediction, prediction_summary, risk_level
from pulseframe.operators.evaluation import (
    CONFUSION_CELLS,
    classification_metrics,
    count_scores,
)
from pulseframe.operators.logistic import WeightTable, logistic
from pulseframe.operators.reshape import constant_rows, union_all, with_computed_columns
from pulseframe.operators.validation import (
    ERROR_COLUMNS,
    fill_defaults,
    is_accepted,
    with_first_failure,
)
from pulseframe.schema import ALL_FEATURES, LABEL
from pulseframe.screening.features import with_derived_measures, with_serving_features
from pulseframe.screening.models import RiskModel, iter_model_pages
from pulseframe.screening.records import with_age_years
from pulseframe.screening.rules import DEFAULT_INPUTS, PREDICTOR_CHECKS

UNSEEN_CATEGORY = "unseen_category"
MODELS_PER_SCAN = 16

PREDICTION_COLUMNS = ("has_disease", "prediction", "risk_level")
RESPONSE_COLUMNS = (
    "prediction",
    "prediction_label",
    "probability",
    "confidence",
    "risk_level",
    "bmi",
    "pulse_pressure",
    "lifestyle_score",
    "explanation",
)


class OutputLayout(NamedTuple):
    """Scoring output columns: ``keys`` for all rows, ``results`` for scored rows and errors for rejected rows."""

    keys: Sequence[str]
    results: Sequence[str]

    def select(self, scored_df: DataFrame) -> DataFrame:
        """Select the key, error and result columns for all rows."""
        return scored_df.select(*self.keys, *ERROR_COLUMNS, *self.results)

    def divide(self, scored_df: DataFrame) -> dict[str, DataFrame]:
        """Split the rows into ``scored`` and ``rejected`` tables."""
        return {
            "scored": scored_df.where(is_accepted()).select(*self.keys, *self.results),
            "rejected": scored_df.where(~is_accepted()).select(
                *self.keys, *ERROR_COLUMNS
            ),
        }


def check_records(records: DataFrame) -> DataFrame:
    """Fill null and NaN inputs in examination records with defaults, then validate against the predictor rules."""
    inputs_df = with_age_years(records).withColumn(
        "weight", F.nanvl("weight", F.lit(None))
    )
    return with_first_failure(
        fill_defaults(inputs_df, DEFAULT_INPUTS), PREDICTOR_CHECKS
    )


def score(validated_df: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``has_disease``, ``prediction``, ``prediction_label``, ``confidence`` and ``risk_level``.

    These are null for rejected rows. An accepted row that the model can't encode is rejected as ``unseen_category``.
    """
    probability = F.col("model_probability")
    has_disease = F.col("has_disease")
    result_columns = {
        "has_disease": F.when(is_accepted(), probability),
        "error_code": F.coalesce(
            "error_code", F.when(probability.isNull(), UNSEEN_CATEGORY)
        ),
    }
    scored_df = (
        model.with_probability(validated_df, "model_probability")
        .withColumns(result_columns)
        .drop("model_probability")
    )
    return scored_df.withColumns(prediction_summary(1 - has_disease, has_disease))


def with_explanation(scored_df: DataFrame) -> DataFrame:
    """Add the derived measures, ``lifestyle_score``, ``reasons`` and the ``explanation`` of ``has_disease``."""
    enriched_df = with_computed_columns(
        with_derived_measures(scored_df),
        lifestyle_score=lifestyle_score(),
        reasons=risk_reasons(),
    )
    explanation_text = explanation(
        F.col("has_disease"), F.col("reasons"), F.col("lifestyle_score")
    )
    return with_computed_columns(enriched_df, explanation=explanation_text)


def build_responses(validated_df: DataFrame, model: RiskModel) -> DataFrame:
    """Score and explain each row, add the ``probability`` struct and round the derived measures to two decimals."""
    has_disease = F.col("has_disease")
    return with_explanation(score(validated_df, model)).withColumns(
        {
            "probability": F.struct((1 - has_disease).alias("no_disease"), has_disease),
            "bmi": round_half_even(F.col("bmi"), 2),
            "pulse_pressure": round_half_even(F.col("pulse_pressure"), 2),
        }
    )


def backtest(
    labelled_df: DataFrame,
    saved_models: DataFrame,
    models_per_scan: int = MODELS_PER_SCAN,
) -> DataFrame:
    """Compute confusion counts, accuracy and exact ROC AUC for every saved model on labelled records."""
    features_df = with_serving_features(labelled_df)
    weights = WeightTable(ALL_FEATURES)

    def evaluate_models(models: Mapping[int, RiskModel]) -> DataFrame:
        weight_rows = (
            (model_id, *weights.row(model.classifier))
            for model_id, model in models.items()
        )
        model_inputs_df = features_df.select(
            "*", constant_rows(weight_rows, f"model_id bigint, {weights.schema}")
        )
        counts_df = count_scores(
            model_inputs_df, logistic(weights.log_odds()), LABEL, ["model_id"]
        )
        return classification_metrics(counts_df, ["model_id"])

    metrics_df = union_all(
        map(evaluate_models, iter_model_pages(saved_models, models_per_scan))
    )
    all_models_df = saved_models.select(
        "model_id", F.size("features").alias("feature_count")
    )
    return (
        all_models_df.join(metrics_df, "model_id", "left")
        .fillna(0, list(CONFUSION_CELLS))
        .select("model_id", "feature_count", *CONFUSION_CELLS, "accuracy", "roc_auc")
    )


def risk_level_transitions(
    inputs_df: DataFrame, old: RiskModel, new: RiskModel
) -> DataFrame:
    """Count the records in each risk level transition when model ``new`` replaces ``old``."""
    scored_df = new.with_probability(old.with_probability(inputs_df, "old"), "new")
    old_prob, new_prob = F.col("old"), F.col("new")
    return scored_df.groupBy(
        risk_level(old_prob).alias("old_level"), risk_level(new_prob).alias("new_level")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(prediction(old_prob) != prediction(new_prob)).alias("class_changes"),
        F.avg(old_prob).alias("mean_old"),
        F.avg(new_prob).alias("mean_new"),
    )
