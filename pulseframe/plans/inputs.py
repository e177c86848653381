"""Readers for the input datasets shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from pulseframe.operators.validation import is_accepted
from pulseframe.schema import CLEAN_COLUMNS
from pulseframe.screening import records
from pulseframe.screening.features import FeatureTable
from pulseframe.screening.submissions import check_requests
from pulseframe.sources.tables import read_table

# In the patients table, rows with the same id are exact duplicates.
PATIENT_KEY = ("id",)


def read_raw_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw patients table."""
    return read_table(spark, data_dir, "patients")


def read_clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated plausible patient records, with ``age_years`` added."""
    return records.clean_records(read_raw_patients(spark, data_dir), PATIENT_KEY)


def read_encoded_patients(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Read and encode the clean patient records, keeping those that have all 17 features."""
    return FeatureTable.encoded(
        read_clean_patients(spark, data_dir).select(*CLEAN_COLUMNS)
    )


def read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated requests that pass the scoring service's validation, with their input columns."""
    return check_requests(read_table(spark, data_dir, "api_requests")).where(
        is_accepted()
    )
