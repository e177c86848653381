"""Build the training table from raw CSV files and load it for training."""

from pyspark.sql import DataFrame, SparkSession

from pulseframe.functions.numeric import double_array
from pulseframe.jobs.ingest import read_csv_records
from pulseframe.operators.scaling import fit_scaling
from pulseframe.schema import PROCESSED_COLUMNS
from pulseframe.screening.features import Encoding, FeatureTable
from pulseframe.screening.records import clean_records, filter_plausible
from pulseframe.session import releases_scratch
from pulseframe.sources import files
from pulseframe.sources.tables import write_table

TABLE_FOLDER = "table"
FEATURE_LIST_FILE = "feature_columns.txt"
ENCODING_FILE = "encoding.json"


@releases_scratch
def prepare(spark: SparkSession, source: str, processed: str) -> DataFrame:
    """Validate, deduplicate, clip, encode and standardize CSV records into the 25-column training table.

    Writes the ``table``, ordered feature names, and fitted clipping bounds and category indexes to ``processed``.
    Returns the written table.
    """
    feature_table = FeatureTable.encoded(clean_records(read_csv_records(spark, source)))
    scaling = fit_scaling(feature_table.rows, feature_table.features)
    training_df = feature_table.rows.withColumns(
        {
            "features": double_array(feature_table.features),
            "scaled_features": scaling.as_array(),
        }
    )
    with files.publishing(spark, processed):
        files.write_text(
            spark,
            f"{processed}/{FEATURE_LIST_FILE}",
            "\n".join(feature_table.features) + "\n",
        )
        files.write_json(
            spark, f"{processed}/{ENCODING_FILE}", feature_table.encoding.to_document()
        )
        return write_table(
            training_df.select(*PROCESSED_COLUMNS), f"{processed}/{TABLE_FOLDER}"
        )


def load_processed(spark: SparkSession, processed: str) -> FeatureTable:
    """Load the output of :func:`prepare` with its fitted encoding."""
    encoding = Encoding.from_document(
        files.read_json(spark, f"{processed}/{ENCODING_FILE}")
    )
    return FeatureTable.stored(
        spark.read.parquet(f"{processed}/{TABLE_FOLDER}"), encoding
    )


def load_training_input(
    spark: SparkSession, processed: str, source: str | None = None
) -> FeatureTable:
    """Load the published output of :func:`prepare` or an externally processed Parquet table.

    If neither exists, fall back to the CSV records that pass plausibility checks, without deduplication or clipping.
    """
    if files.is_published(spark, processed):
        return load_processed(spark, processed)
    if files.first_data_files(spark, processed, 1) and not files.exists(
        spark, f"{processed}/{files.STATUS_FILE}"
    ):
        return FeatureTable.stored(spark.read.parquet(processed))
    if source is None:
        raise FileNotFoundError(
            f"{processed} holds no finished training table, and there is no CSV to fall back on"
        )
    return FeatureTable.basic(filter_plausible(read_csv_records(spark, source)))
