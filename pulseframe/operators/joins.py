"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.reshape import MAX_BROADCAST_ROWS, null_safe_join
from pulseframe.session import materialize

ROWS_PER_SALT = 200_000
MAX_SALTED_KEYS = 10_000


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_size: int | None = None,
    max_broadcast: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup`` table with one row per key, using null-safe equality.

    The lookup is broadcast if ``lookup_size`` (its row count by default) is at most ``max_broadcast``. Otherwise
    hot keys are salted and their lookup rows replicated, which spreads each hot key across multiple tasks.
    """
    if (lookup.count() if lookup_size is None else lookup_size) <= max_broadcast:
        return null_safe_join(df, F.broadcast(lookup), keys, "left")

    salt_counts = (
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("salts"))
        .where("salts > 1")
    )
    hot_keys = F.broadcast(
        materialize(salt_counts.orderBy(F.desc("salts"), *keys).limit(MAX_SALTED_KEYS))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted = null_safe_join(df, hot_keys, keys, "left").withColumn(
        "salt", F.spark_partition_id() % num_salts
    )
    replicated = null_safe_join(lookup, hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted.drop("salts"),
        replicated.drop("salts").hint("merge"),
        [*keys, "salt"],
        "left",
    ).drop("salt")
