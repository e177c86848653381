"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory. Every stage except the last preserves the columns of ``docs``.

    python corpus_pipeline.py CORPUS_FOLDER WORKSPACE
"""

import argparse
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.language import drop_unidentified, fit_language_model
from pulseframe.llm.quality import drop_low_quality, fit_quality_model
from pulseframe.llm.queries import pack_for_training
from pulseframe.llm.simhash import drop_near_duplicates
from pulseframe.llm.suffix_dedup import drop_repeated_passages
from pulseframe.llm.tables import CLEAN_GRADE, read_corpus_table, read_ratings
from pulseframe.operators.reshape import create_small_table
from pulseframe.session import (
    build_session,
    new_scratch_folder,
    scratch_scope,
    new_scratch_table_folder,
)
from pulseframe.sources import files
from pulseframe.sources.tables import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TABLE_FOLDER = "table"
REPORT_FILE = "report.json"
REPORT_SCHEMA = (
    "stage string, corpus string, rows_in bigint, rows_out bigint, seconds double"
)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic and empty documents using a quality classifier trained on the corpus labels."""
    model = fit_quality_model(
        read_corpus_table(spark, sf_dir, "documents"), read_ratings(spark, sf_dir)
    )
    return drop_low_quality(docs, model, CLEAN_GRADE)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents reliably identified as one of the languages in ``docs``. Drop those with no letters."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that repeat 100 or more earlier bytes, drop documents left empty and recompute ``n_chars``."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the segments of the packed training sequences with their ids."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_clean),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is written to shared storage and read back. Only the final output is retained and returned.
    """
    docs, (*filter_stages, (final_name, final_stage)) = (
        read_corpus_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with scratch_scope(spark):
        for _, stage in filter_stages:
            docs = _write_stage(stage, docs, sf_dir, new_scratch_table_folder(spark))
        return _write_stage(
            final_stage, docs, sf_dir, new_scratch_folder(spark, final_name)
        )


def run_in_workspace(spark: SparkSession, corpus: str, workspace: str) -> DataFrame:
    """Like :func:`run`, but save each stage's ``table`` under the stage name and return one report row per stage.

    A rerun in the same ``workspace`` resumes from the first incomplete stage, so a failure loses at most one stage.
    A workspace created for another corpus is rejected. Changed documents also require a new workspace.
    """
    docs = read_corpus_table(spark, corpus, "documents")
    reports = []
    is_reusable = True
    fs, path = files.resolve_hadoop_path(spark, corpus)
    corpus_uri = fs.makeQualified(path).toString()
    for name, stage in STAGES:
        stage_dir = f"{workspace}/{name}"
        table_path = f"{stage_dir}/{TABLE_FOLDER}"
        report_path = f"{stage_dir}/{REPORT_FILE}"
        is_reusable = is_reusable and files.is_published(spark, stage_dir)
        if not is_reusable:
            with files.publishing(spark, stage_dir):
                start_time = time.monotonic()
                row_counts = {
                    "rows_in": docs.count(),
                    "rows_out": _write_stage(stage, docs, corpus, table_path).count(),
                }
                report = {
                    "stage": name,
                    "corpus": corpus_uri,
                    **row_counts,
                    "seconds": round(time.monotonic() - start_time, 1),
                }
                files.write_json(spark, report_path, report)
        report = files.read_json(spark, report_path)
        if report["corpus"] != corpus_uri:
            raise ValueError(
                f"{workspace} holds the stages of another corpus: {report['corpus']}"
            )
        reports.append(list(report.values()))
        docs = spark.read.parquet(table_path)
    return create_small_table(spark, reports, REPORT_SCHEMA)


def _write_stage(
    stage: Stage, docs: DataFrame, corpus: str, output_path: str
) -> DataFrame:
    with scratch_scope(docs.sparkSession):
        return write_table(stage(docs.sparkSession, docs, corpus), output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "workspace",
        help="a folder for the stages' results; the pieces end up in packing/table",
    )
    arguments = parser.parse_args()
    run_in_workspace(build_session(), arguments.corpus, arguments.workspace).drop(
        "corpus"
    ).show()
