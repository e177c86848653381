"""Helpers for the document schema shared by all operators: an integer ``doc_id`` and a string ``text``.

Both are nullable, and ids need not be unique. Rows with the same id and text are treated as the same document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.joins import left_join_lookup
from pulseframe.operators.reshape import create_small_table
from pulseframe.session import materialize

MAX_DOC_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a hash of id and text. Unlike the id, it is never null and distinguishes texts that share an id."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def document_order() -> Column:
    """Return the id as a non-null sort key. Documents with a null id sort last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))


def sample_training_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> DataFrame:
    """Return the ``key``, full ``text`` and ``label`` of up to ``max_rows`` documents totalling at most ``max_bytes``.

    ``labels_df`` holds each candidate's ``key`` (:func:`document_key`), ``size`` and ``label``. Candidates are taken in
    key order, skipping any that exceed the remaining bytes, so the sample is independent of partitioning. If
    ``balanced``, labels are interleaved. A document with multiple labels gets the lowest.
    """
    candidates_df = (
        labels_df.where(
            F.col("label").isNotNull() & F.col("size").between(1, max_bytes)
        )
        .groupBy("key", "size")
        .agg(F.min("label").alias("label"))
    )
    sort_key = F.col("key")
    if balanced:
        # Keys are uniformly distributed, so this approximates a document's rank within its label.
        candidates_df = left_join_lookup(
            candidates_df, materialize(labels_df.groupBy("label").count()), ["label"]
        )
        sort_key = (sort_key / 2.0**64 + 0.5) * F.col("count")
    sampled_rows, remaining_bytes = [], max_bytes
    for row in candidates_df.orderBy(sort_key, "key").take(max_rows):
        if row.size <= remaining_bytes:
            sampled_rows.append((row.key, row.label))
            remaining_bytes -= row.size
    sample_df = create_small_table(
        docs_df.sparkSession,
        sampled_rows,
        candidates_df.select("key", "label").schema.toDDL(),
    )
    texts_df = docs_df.select(document_key().alias("key"), "text").join(
        F.broadcast(sample_df), "key"
    )
    return texts_df.select("key", sanitize_text().alias("text"), "label").distinct()
