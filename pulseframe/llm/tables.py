"""Readers for the tables in a corpus directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.sources.tables import table_path

CLEAN_GRADE = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels`` and compute a ``grade`` per ``doc_id``: one point each for being well-formed and non-toxic.

    The grade is null if either label is missing.
    """
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select(
        "doc_id", F.expr("int(quality > 0) + int(toxic <= 0) AS grade")
    )
