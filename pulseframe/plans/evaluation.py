"""Queries that evaluate models using their logged scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions.numeric import percent
from pulseframe.functions.predictions import (
    logged_probability,
    prediction,
    prediction_summary,
    risk_level,
)
from pulseframe.jobs import evaluate
from pulseframe.operators import evaluation
from pulseframe.schema import LABEL
from pulseframe.session import new_scratch_folder
from pulseframe.sources.tables import read_table, table_path

BY_MODEL = ("model_id",)
THINNED_THRESHOLDS = 1000


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _curve_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts per model and score. Curves use scores cast to 32-bit floats."""
    return evaluation.count_scores(
        _read_holdout_scores(spark, data_dir),
        logged_probability().cast("float"),
        LABEL,
        BY_MODEL,
    )


def publish_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return each model's confusion matrix counts and six metrics."""
    return evaluate.evaluate(
        spark,
        table_path(data_dir, "holdout_scores"),
        new_scratch_folder(spark, "metrics"),
    )


def prediction_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, label, confidence and risk level for each logged probability pair."""
    negative_prob = logged_probability(0)
    positive_prob = logged_probability(1)
    columns = {
        "no_disease": negative_prob,
        "has_disease": positive_prob,
        "prob_positive": positive_prob.cast("float"),
        **prediction_summary(negative_prob, positive_prob),
    }
    return (
        _read_holdout_scores(spark, data_dir)
        .withColumns(columns)
        .select("score_id", *columns)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, as counts and percentages."""
    predicted = prediction(logged_probability())
    return evaluation.confusion_table(
        _read_holdout_scores(spark, data_dir), F.col(LABEL), predicted, BY_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return evaluation.roc_points(_curve_counts(spark, data_dir), BY_MODEL)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve."""
    return evaluation.precision_recall_points(_curve_counts(spark, data_dir), BY_MODEL)


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and PR AUC, using both conventions for precision at zero recall."""
    return evaluation.classification_metrics(
        _curve_counts(spark, data_dir), BY_MODEL
    ).select(
        *BY_MODEL,
        "thresholds",
        "roc_auc",
        "pr_auc_from_one",
        F.col("pr_auc").alias("pr_auc_from_first"),
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and PR AUC from about 1,000 thresholds, without shuffling the scores."""
    scores = _read_holdout_scores(spark, data_dir)
    counts = evaluation.count_score_ranges(
        scores, logged_probability(), LABEL, BY_MODEL, THINNED_THRESHOLDS
    )
    metrics = evaluation.classification_metrics(counts, BY_MODEL)
    return metrics.select(*BY_MODEL, "positives", "negatives", "roc_auc", "pr_auc")


def metrics_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per model and clinic, to find sites where a model underperforms."""
    group_keys = (*BY_MODEL, "clinic_id")
    counts = evaluation.count_scores(
        _read_holdout_scores(spark, data_dir), logged_probability(), LABEL, group_keys
    )
    return evaluation.classification_metrics(counts, group_keys).select(
        *group_keys,
        F.expr("positives + negatives AS row_count"),
        "positives",
        "accuracy",
        "weighted_precision",
        "weighted_f1",
        "roc_auc",
    )


def risk_level_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean predicted probability with the observed disease rate for each model and risk level."""
    positive_prob = logged_probability()
    actual = F.col(LABEL)
    level_stats = (
        _read_holdout_scores(spark, data_dir)
        .groupBy(*BY_MODEL, risk_level(positive_prob).alias("risk_level"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(positive_prob).alias("mean_probability"),
            F.count_if(actual.isin(0, 1)).alias("labelled"),
            F.count_if(actual == 1).alias("positives"),
        )
    )
    return level_stats.select(
        *BY_MODEL,
        "risk_level",
        "row_count",
        percent(
            "row_count", F.sum("row_count").over(Window.partitionBy(*BY_MODEL))
        ).alias("percent"),
        "mean_probability",
        "labelled",
        "positives",
        F.try_divide("positives", "labelled").alias("disease_rate"),
    )
