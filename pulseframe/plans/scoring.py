"""Queries that score and explain requests, forms and records with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.explanations import risk_reasons
from pulseframe.functions.predictions import risk_level
from pulseframe.jobs import evaluate, score
from pulseframe.operators.reshape import top_k
from pulseframe.plans.inputs import read_clean_patients
from pulseframe.screening import scoring
from pulseframe.screening.features import with_derived_measures
from pulseframe.screening.models import load_model, load_latest_models
from pulseframe.screening.records import filter_labelled, filter_known_codes
from pulseframe.session import new_scratch_folder
from pulseframe.sources.tables import read_table, table_path


def _job_paths(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str, str]:
    """Return the input, model and output paths for a job."""
    return (
        table_path(data_dir, table),
        table_path(data_dir, "saved_models"),
        new_scratch_folder(spark, "scores"),
    )


def _read_scorable_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_known_codes(read_clean_patients(spark, data_dir))


def _score_clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, table_path(data_dir, "saved_models")).with_probability(
        _read_scorable_patients(spark, data_dir)
    )


def score_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each API request, returning a prediction with its explanation or a rejection reason."""
    return score.score_requests(spark, *_job_paths(spark, data_dir, "api_requests"))


def score_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with defaults for missing inputs, returning a prediction or a rejection reason."""
    return score.score_incomplete_requests(
        spark, *_job_paths(spark, data_dir, "api_requests")
    )


def score_intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each intake form, returning a prediction or the rejection stage and reason."""
    return score.score_forms(spark, *_job_paths(spark, data_dir, "intake_forms"))


def score_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each examination record, returning a prediction or the reason it cannot be scored."""
    return score.score_records(spark, *_job_paths(spark, data_dir, "patients"))


def risk_factor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the human-readable risk factors for each clean record, independent of any model."""
    reasons_df = with_derived_measures(read_clean_patients(spark, data_dir)).select(
        "id", risk_reasons().alias("reasons")
    )
    return reasons_df.withColumn("reason_count", F.size("reasons"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean record's disease probability with an explanation based on its risk factors."""
    return scoring.with_explanation(_score_clean_patients(spark, data_dir)).select(
        "id", "has_disease", "explanation"
    )


def highest_risk_patients(
    spark: SparkSession, data_dir: str, per_clinic: int = 10
) -> DataFrame:
    """Return each clinic's top ``per_clinic`` records by predicted risk, for follow-up."""
    scored_df = _score_clean_patients(spark, data_dir).select(
        "clinic_id", "id", "has_disease"
    )
    highest_risk_df = top_k(
        scored_df, per_clinic, [F.desc("has_disease"), "id"], by=["clinic_id"]
    )
    risk_level_col = risk_level(F.col("has_disease")).alias("risk_level")
    return highest_risk_df.select(
        "clinic_id", "place", "id", "has_disease", risk_level_col
    )


def assess_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's confusion counts and six metrics on the 20% test set, and write its curves."""
    return evaluate.assess(spark, *_job_paths(spark, data_dir, "patients"))


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the clean, labelled records."""
    return scoring.backtest(
        filter_labelled(_read_scorable_patients(spark, data_dir)),
        read_table(spark, data_dir, "saved_models"),
    )


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk level transitions from the previous saved model to the current one, if both exist."""
    models = list(
        load_latest_models(read_table(spark, data_dir, "saved_models"), 2).values()
    )
    patients_df = _read_scorable_patients(spark, data_dir).where(
        F.lit(len(models) == 2)
    )
    return scoring.risk_level_transitions(patients_df, old=models[-1], new=models[0])
