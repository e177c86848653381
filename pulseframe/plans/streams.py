"""Queries that replay a stored table as a stream, in several micro-batches with a restart, and return the output."""

from pyspark.sql import DataFrame, SparkSession

from pulseframe.screening.models import load_model
from pulseframe.session import new_scratch_folder
from pulseframe.sources.tables import table_path
from pulseframe.streaming import ingest, monitors, serving
from pulseframe.streaming.replay import replay


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return exactly one response per request."""
    model = load_model(spark, table_path(data_dir, "saved_models"))
    output_dir = new_scratch_folder(spark, "answers")
    replay(
        spark,
        data_dir,
        "api_requests",
        lambda requests_df: serving.serve(requests_df, model, output_dir),
    )
    return serving.read_responses(spark, output_dir)


def stream_ingest_clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV lines as a stream and return the clean table."""
    output_dir = new_scratch_folder(spark, "clean")
    replay(
        spark,
        data_dir,
        "patient_lines",
        lambda lines_df: ingest.ingest_clean(lines_df, output_dir),
    )
    return ingest.read_clean_records(spark, output_dir)


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of accepted, rejected and late requests."""
    output_dir = new_scratch_folder(spark, "request-counts")
    replay(
        spark,
        data_dir,
        "api_requests",
        lambda requests_df: monitors.monitor_requests(requests_df, output_dir),
    )
    return monitors.read_request_counts(spark, output_dir)


def stream_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of plausibility rule violations per clinic."""
    output_dir = new_scratch_folder(spark, "violation-counts")
    replay(
        spark,
        data_dir,
        "patients",
        lambda records_df: monitors.monitor_violations(records_df, output_dir),
    )
    return monitors.read_violation_counts(spark, output_dir)


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily confusion counts and accuracy for each model."""
    output_dir = new_scratch_folder(spark, "confusion-counts")
    replay(
        spark,
        data_dir,
        "holdout_scores",
        lambda scores_df: monitors.monitor_confusion(scores_df, output_dir),
    )
    return monitors.read_confusion_counts(spark, output_dir)
