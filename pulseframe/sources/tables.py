"""Read screening tables with their declared schemas, and write results."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pulseframe.schema import OPTIONAL_COLUMNS, TABLE_SCHEMAS
from pulseframe.session import map_concurrently
from pulseframe.sources.files import archive


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a screening table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_as(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read any Parquet location with the schema declared for ``table``.

    Raises ``ValueError`` if required columns are missing, since Spark would silently fill them with nulls.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(location)
    missing_columns = (
        set(df.columns) - set(spark.read.parquet(location).columns) - OPTIONAL_COLUMNS
    )
    if missing_columns:
        raise ValueError(
            f"{location} is no {table} table: it lacks {', '.join(sorted(missing_columns))}"
        )
    return df


def is_table(location: str) -> bool:
    """Return whether ``location`` refers to a table, based on its ``.parquet`` suffix."""
    return location.rstrip("/").endswith(".parquet")


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table. Any existing version is archived first."""
    archive(df.sparkSession, location)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> dict[str, DataFrame]:
    """Compute reports concurrently, write each as a table under ``output_dir`` and return the tables by name."""
    report_dfs = map_concurrently(
        spark,
        lambda name: write_table(reports[name](), f"{output_dir}/{name}"),
        reports,
    )
    return dict(zip(reports, report_dfs))
