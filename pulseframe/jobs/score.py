"""Batch scoring jobs for requests, intake forms and examination records.

``model`` is a model directory or a ``saved_models`` table. Every job writes ``scored`` and ``rejected`` tables
under ``output``, so invalid rows are retained without failing the job. It returns the union of both tables,
with nulls for missing columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.reshape import union_all
from pulseframe.screening import scoring, submissions
from pulseframe.screening.models import import_model, load_model
from pulseframe.screening.scoring import (
    PREDICTION_COLUMNS,
    RESPONSE_COLUMNS,
    OutputLayout,
)
from pulseframe.session import cached
from pulseframe.sources.tables import read_as, write_table


def score_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score each distinct logged request as the scoring service would, including an explanation."""
    validated_df = submissions.check_requests(read_as(spark, requests, "api_requests"))
    responses_df = scoring.build_responses(validated_df, load_model(spark, model))
    return _write_scores(
        responses_df, OutputLayout(["request_id"], RESPONSE_COLUMNS), output
    )


def score_incomplete_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score each distinct request, using defaults for missing inputs and the predictor's wider validation ranges."""
    validated_df = submissions.check_requests_with_defaults(
        read_as(spark, requests, "api_requests")
    )
    scored_df = scoring.score(validated_df, load_model(spark, model))
    return _write_scores(
        scored_df,
        OutputLayout(["request_id"], ["defaulted", *PREDICTION_COLUMNS]),
        output,
    )


def score_forms(spark: SparkSession, forms: str, model: str, output: str) -> DataFrame:
    """Validate each distinct intake form against the form and service rules, then score it."""
    validated_df = submissions.check_forms_for_scoring(
        read_as(spark, forms, "intake_forms")
    )
    scored_df = scoring.score(validated_df, load_model(spark, model))
    result_columns = ["has_disease", "prediction", "confidence", "risk_level"]
    return _write_scores(
        scored_df, OutputLayout(["form_id", "status"], result_columns), output
    )


def score_records(
    spark: SparkSession, patients: str, model: str, output: str
) -> DataFrame:
    """Score each distinct examination record, filling missing values with defaults and rejecting invalid values."""
    validated_df = scoring.check_records(
        read_as(spark, patients, "patients").distinct()
    )
    return _write_scores(
        scoring.score(validated_df, load_model(spark, model)),
        OutputLayout(["id"], PREDICTION_COLUMNS),
        output,
    )


def score_with_pipeline(
    spark: SparkSession, requests: str, pipeline: str, manifest: str, output: str
) -> DataFrame:
    """Score each distinct request with the scaler and logistic classifier from a saved Spark ML pipeline."""
    model = import_model(spark, pipeline, manifest)
    scored_df = scoring.score(
        submissions.check_requests(read_as(spark, requests, "api_requests")), model
    )
    result_df = scored_df.withColumn(
        "feature_count", F.lit(len(model.classifier.features))
    )
    return _write_scores(
        result_df,
        OutputLayout(["request_id"], ["feature_count", *PREDICTION_COLUMNS]),
        output,
    )


def _write_scores(scored_df: DataFrame, layout: OutputLayout, output: str) -> DataFrame:
    with cached(layout.select(scored_df)) as output_df:
        written_dfs = [
            write_table(df, f"{output}/{name}")
            for name, df in layout.divide(output_df).items()
        ]
    return layout.select(union_all(written_dfs))
