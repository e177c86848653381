"""Run the prepare, train and score jobs in sequence, passing intermediate results through files."""

from pyspark.sql import DataFrame, SparkSession

from pulseframe.jobs.prepare import prepare
from pulseframe.jobs.score import score_requests
from pulseframe.jobs.train import train_prepared
from pulseframe.sources import files

PROCESSED_FOLDER = "processed"
MODEL_FOLDER = "model"
RESPONSES_FOLDER = "responses"


def train_and_score(
    spark: SparkSession, source: str, requests: str, workspace: str
) -> DataFrame:
    """Train, tune and save a model from CSV data, then use it to score requests.

    A rerun in the same ``workspace`` resumes from any published training table or model,
    so new training data requires a new workspace. Returns the scored and rejected requests.
    """
    processed_dir = f"{workspace}/{PROCESSED_FOLDER}"
    model_dir = f"{workspace}/{MODEL_FOLDER}"
    if not files.is_published(spark, model_dir):
        if not files.is_published(spark, processed_dir):
            prepare(spark, source, processed_dir)
        train_prepared(spark, processed_dir, model_dir)
    return score_requests(spark, requests, model_dir, f"{workspace}/{RESPONSES_FOLDER}")
