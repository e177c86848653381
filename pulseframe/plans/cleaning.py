"""Queries that load, profile and clean examination records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions.clinical import bmi
from pulseframe.jobs import explore, ingest
from pulseframe.operators import profiling, sketches
from pulseframe.operators.duplicates import (
    count_duplicates,
    deduplicate,
    first_distinct,
)
from pulseframe.plans.inputs import PATIENT_KEY, read_clean_patients, read_raw_patients
from pulseframe.schema import (
    CLEAN_COLUMNS,
    COLUMN_DESCRIPTIONS,
    LABEL,
    RECORD_COLUMNS,
    RECORDED_VALUES,
)
from pulseframe.screening import quality
from pulseframe.screening.records import filter_plausible
from pulseframe.session import new_scratch_folder
from pulseframe.sources.csv_lines import infer_types
from pulseframe.sources.tables import read_table, table_path

PREVIEW_ROWS = 10
PREVIEW_COLUMNS = (
    "age_years",
    "gender",
    "height",
    "weight",
    "ap_hi",
    "ap_lo",
    "cholesterol",
    "gluc",
    "bmi",
    LABEL,
)
TOP_VALUES = 5


def ingest_patient_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all source CSV files as typed records, quarantining malformed lines."""
    return ingest.ingest(
        spark,
        table_path(data_dir, "patient_lines"),
        new_scratch_folder(spark, "ingest"),
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types to identify files that don't match the expected schema."""
    return infer_types(
        read_table(spark, data_dir, "patient_lines"), RECORD_COLUMNS, ["file_name"]
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the patients table and each column's stored type and description."""
    return profiling.describe_schema(
        spark.read.parquet(table_path(data_dir, "patients")), COLUMN_DESCRIPTIONS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mode, mean, quartiles and dispersion of every raw column except the id."""
    return profiling.profile_columns(
        read_raw_patients(spark, data_dir), RECORDED_VALUES
    )


def most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's five most frequent values, to detect value heaping and unexpected codes."""
    return profiling.frequent_values(
        read_raw_patients(spark, data_dir), RECORDED_VALUES, TOP_VALUES
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, before and after the plausibility filter."""
    return quality.missing_values(
        quality.aggregate_quality_totals(read_raw_patients(spark, data_dir))
    )


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that violate each plausibility rule."""
    return quality.violation_counts(
        quality.aggregate_quality_totals(read_raw_patients(spark, data_dir))
    )


def implausible_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected as implausible, with every rule that each one violates."""
    return quality.implausible_records(
        read_raw_patients(spark, data_dir), ["id", "clinic_id"]
    )


def rule_set_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the four rule sets disagree, such as on records accepted for serving but not for training."""
    return quality.rule_agreement(
        deduplicate(read_raw_patients(spark, data_dir), PATIENT_KEY)
    )


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated plausible records, with age in years."""
    return read_clean_patients(spark, data_dir).select(*CLEAN_COLUMNS)


def preview_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the ten clean records with the lowest ids."""
    first_rows = first_distinct(
        filter_plausible(read_raw_patients(spark, data_dir)), "id", PREVIEW_ROWS
    )
    numbered = first_rows.withColumns(
        {"row_no": F.row_number().over(Window.orderBy("id")), "bmi": bmi()}
    )
    return numbered.select("id", "row_no", *PREVIEW_COLUMNS)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates among the plausible records, matching with and without the id column."""
    return quality.duplicate_counts(
        count_duplicates(
            filter_plausible(read_raw_patients(spark, data_dir)), RECORD_COLUMNS
        )
    )


def distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plausible examinations by their recorded values, keeping the lowest id of each."""
    distinct_records = (
        filter_plausible(read_raw_patients(spark, data_dir))
        .select(*RECORD_COLUMNS)
        .distinct()
    )
    deduplicated = distinct_records.groupBy(*RECORDED_VALUES).agg(
        F.min("id").alias("id"), F.count("*").alias("id_count")
    )
    return deduplicated.select(*RECORD_COLUMNS, "id_count")


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of records and input combinations, to size deduplication and scoring workloads."""
    input_columns = [name for name in RECORDED_VALUES if name != LABEL]
    column_sets = {
        "with_id": RECORD_COLUMNS,
        "without_id": RECORDED_VALUES,
        "inputs_only": input_columns,
    }
    return sketches.approximate_distinct_rows(
        read_raw_patients(spark, data_dir), column_sets
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained and dropped record counts, and the column count, for each preparation stage."""
    return quality.funnel(
        quality.stage_totals(
            read_raw_patients(spark, data_dir), read_clean_patients(spark, data_dir)
        )
    )


def retention_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each clinic's record retention after validation and deduplication."""
    return quality.retention(
        read_raw_patients(spark, data_dir), ["clinic_id"], PATIENT_KEY
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scores and grades for completeness, validity, consistency and accuracy."""
    return explore.report_quality(
        spark, table_path(data_dir, "patients"), new_scratch_folder(spark, "quality")
    )
