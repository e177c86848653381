"""Streaming aggregations over requests, records and scores.

The monitors use no watermark, because late rows must still count toward their original hour or day. Each
micro-batch writes only updated rows, and the ``read_`` functions return the latest version of each row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.functions.predictions import logged_probability, prediction
from pulseframe.operators.evaluation import accuracy, confusion_counts
from pulseframe.operators.validation import (
    is_accepted,
    unpivot_violation_totals,
    violation_totals,
)
from pulseframe.schema import LABEL
from pulseframe.screening.records import with_age_years
from pulseframe.screening.rules import VIOLATIONS
from pulseframe.screening.submissions import check_requests
from pulseframe.streaming import runtime

BY_HOUR = ["hour_start"]
BY_CLINIC = ["clinic_id"]
BY_MODEL_AND_DAY = ["model_id", "score_date"]

# Maps each error code to its count column.
ERROR_COUNTS = {
    "body": "bad_body",
    "missing": "missing_field",
    "format": "bad_format",
    "range": "out_of_range",
    "pressure_order": "bad_pressure_order",
}

# Hour and day buckets are computed from epoch microseconds, so they are UTC regardless of the session time zone.
HOUR = 3600 * 1_000_000
DAY = 24 * HOUR
LATE_AFTER = HOUR


def monitor_requests(
    requests: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count distinct requests by hour sent: total, accepted, rejected by error code, and received late."""
    sent_micros = F.unix_micros(F.coalesce("sent_at", "received_at"))
    hour_start = F.timestamp_micros(sent_micros - F.pmod(sent_micros, F.lit(HOUR)))
    counts_df = (
        check_requests(requests, keep=["sent_at", "received_at"])
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_accepted()).alias("accepted"),
            *(
                F.count_if(F.col("error_code") == code).alias(name)
                for code, name in ERROR_COUNTS.items()
            ),
            F.count_if(F.unix_micros("received_at") > sent_micros + LATE_AFTER).alias(
                "late"
            ),
        )
    )
    return runtime.start_update_stream(counts_df, output, BY_HOUR, interval)


def read_request_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts from :func:`monitor_requests`."""
    return runtime.read_updated(spark, output, BY_HOUR)


def monitor_violations(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count records and violations of each training rule per clinic."""
    counts_df = violation_totals(with_age_years(records), VIOLATIONS, BY_CLINIC)
    return runtime.start_update_stream(counts_df, output, BY_CLINIC, interval)


def read_violation_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts from :func:`monitor_violations`, with one row per clinic and violated rule."""
    totals_df = runtime.read_updated(spark, output, BY_CLINIC)
    violations_df = unpivot_violation_totals(totals_df, VIOLATIONS, BY_CLINIC).where(
        "violations > 0"
    )
    return violations_df.select(
        "clinic_id",
        "rule_name",
        "violations",
        F.col("row_count").alias("clinic_rows"),
        "percent",
    )


def monitor_confusion(
    scores: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track confusion counts and accuracy per model and scoring date."""
    actual = F.col(LABEL)
    score_date = F.date_from_unix_date(
        F.floor(F.unix_micros("scored_at") / DAY).cast("int")
    )
    counts_df = scores.groupBy("model_id", score_date.alias("score_date")).agg(
        *confusion_counts(actual, prediction(logged_probability())),
        F.count_if(actual.isNull() | ~actual.isin(0, 1)).alias("unlabelled"),
    )
    return runtime.start_update_stream(
        counts_df.withColumn("accuracy", accuracy()), output, BY_MODEL_AND_DAY, interval
    )


def read_confusion_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts from :func:`monitor_confusion`."""
    return runtime.read_updated(spark, output, BY_MODEL_AND_DAY)
