"""Filtering and cleaning of examination records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.clinical import age_years
from pulseframe.operators.duplicates import deduplicate
from pulseframe.operators.validation import combine_checks, passes_checks
from pulseframe.schema import LABEL, RECORD_COLUMNS
from pulseframe.screening.rules import CODE_CHECKS, TRAINING_CHECKS


def with_age_years(records_df: DataFrame) -> DataFrame:
    """Add ``age_years``."""
    return records_df.withColumn("age_years", age_years())


def is_plausible() -> Column:
    """Return whether a record has all five measures and passes the training rules. Requires ``age_years``; never null."""
    return passes_checks(TRAINING_CHECKS)


def filter_plausible(records_df: DataFrame) -> DataFrame:
    """Add ``age_years`` and filter to plausible records, without deduplicating."""
    return with_age_years(records_df).where(combine_checks(TRAINING_CHECKS))


def clean_records(
    records_df: DataFrame, key: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Return the plausible records with ``age_years``, deduplicated on ``key``.

    If rows with the same id are known to be duplicates, pass ``key=["id"]`` to allow column pruning: Spark then
    reads and shuffles only the columns used downstream.
    """
    return with_age_years(deduplicate(filter_plausible(records_df), key))


def filter_labelled(records_df: DataFrame) -> DataFrame:
    """Return the records whose label is 0 or 1."""
    return records_df.where(F.col(LABEL).isin(0, 1))


def filter_known_codes(records_df: DataFrame) -> DataFrame:
    """Return the records with an allowed value in all six coded columns."""
    return records_df.where(combine_checks(CODE_CHECKS))
