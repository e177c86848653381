"""Queries that parse and validate scoring requests and intake forms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions.choices import matching_names
from pulseframe.functions.numeric import percent
from pulseframe.operators.validation import ERROR_COLUMNS, is_accepted
from pulseframe.schema import INPUTS
from pulseframe.screening import submissions
from pulseframe.sources.tables import read_table


def _matching_input_names(predicate: str) -> Column:
    return F.when(
        F.col("is_object"),
        matching_names({name: predicate.format(name) for name in INPUTS}),
    )


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's JSON body into typed columns and list any missing or unparseable fields."""
    return submissions.parse_requests(
        read_table(spark, data_dir, "api_requests")
    ).select(
        "request_id",
        "is_object",
        *(F.expr(f"nanvl({name}, NULL) AS {name}") for name in INPUTS),
        _matching_input_names("{} IS NULL").alias("missing_fields"),
        _matching_input_names("isnan({})").alias("unreadable_fields"),
    )


def validate_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the scoring API rules and report its first error, if any."""
    validated_df = submissions.check_requests(
        read_table(spark, data_dir, "api_requests")
    )
    return validated_df.select(
        "request_id", is_accepted().alias("accepted"), *ERROR_COLUMNS
    )


def validate_predictor_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's inputs with defaults applied, or its first error under the predictor rules."""
    validated_df = submissions.check_requests_with_defaults(
        read_table(spark, data_dir, "api_requests")
    )
    accepted = is_accepted()
    return validated_df.select(
        "request_id",
        *ERROR_COLUMNS,
        *(F.when(accepted, F.col(name)).alias(name) for name in INPUTS),
    )


def validate_intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each intake form against the form rules and report its first error, if any."""
    validated_df = submissions.check_forms(read_table(spark, data_dir, "intake_forms"))
    return validated_df.select(
        "form_id", is_accepted().alias("accepted"), *ERROR_COLUMNS
    )


def request_rejections_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by clinic and error, with their percentage of the clinic's requests."""
    validated_df = submissions.check_requests(
        read_table(spark, data_dir, "api_requests"), keep=["clinic_id"]
    )
    outcome_counts_df = validated_df.groupBy("clinic_id", *ERROR_COLUMNS).agg(
        F.count("*").alias("rejected")
    )
    return (
        outcome_counts_df.withColumn(
            "clinic_requests", F.sum("rejected").over(Window.partitionBy("clinic_id"))
        )
        .where(~is_accepted())
        .withColumn("percent", percent("rejected", "clinic_requests"))
    )
