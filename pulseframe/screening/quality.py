"""Data quality reports on the raw records and on row retention after cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.choices import bucketize, matching_names
from pulseframe.functions.clinical import bmi
from pulseframe.functions.numeric import percent
from pulseframe.operators.duplicates import count_duplicates, summarize_duplicates
from pulseframe.operators.frequencies import Frequencies
from pulseframe.operators.outliers import box_statistics
from pulseframe.operators.profiling import aggregate_missing_totals, missing_counts
from pulseframe.operators.reshape import explode_rows, merge_aggregates
from pulseframe.operators.validation import (
    count_violations,
    passes_checks,
    present,
    unpivot_violation_totals,
)
from pulseframe.schema import (
    CLEAN_COLUMNS,
    CODES,
    ENGINEERED_COLUMNS,
    PROCESSED_COLUMNS,
    RECORD_COLUMNS,
    RECORDED_MEASURES,
    RECORDED_VALUES,
)
from pulseframe.screening import rules
from pulseframe.screening.records import is_plausible, with_age_years

# Minimum percentage scores for the "good" and "excellent" grades.
GRADE_THRESHOLDS = (80, 95)
GRADES = ("needs_improvement", "good", "excellent")


def _is_missing(name: str) -> str:
    return f"({name} IS NULL OR isnan({name}))"


def aggregate_quality_totals(records_df: DataFrame) -> DataFrame:
    """Aggregate missing value and rule violation counts into at most two rows, so both reports share one scan."""
    stages = {"raw": F.lit(True), "plausible": is_plausible()}
    return aggregate_missing_totals(
        with_age_years(records_df),
        RECORD_COLUMNS,
        stages,
        *count_violations(rules.VIOLATIONS),
    )


def violation_counts(quality_totals_df: DataFrame) -> DataFrame:
    """Count violations per training rule from :func:`aggregate_quality_totals`. ``total`` counts violations, not records."""
    rule_counts_df = quality_totals_df.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("row_count", *rules.VIOLATIONS)
        )
    )
    totals_df = rule_counts_df.withColumn("total", F.expr(" + ".join(rules.VIOLATIONS)))
    return unpivot_violation_totals(totals_df, [*rules.VIOLATIONS, "total"]).drop(
        "row_count"
    )


def failure_reason_columns() -> dict[str, Column]:
    """Build the ``broken_rules`` and ``missing_fields`` columns for implausible records. Requires ``age_years``."""
    return {
        "broken_rules": matching_names(rules.VIOLATIONS),
        "missing_fields": matching_names(
            {name: _is_missing(name) for name in RECORDED_MEASURES}
        ),
    }


def implausible_records(
    records_df: DataFrame, output_columns: Sequence[str]
) -> DataFrame:
    """Return ``output_columns`` for implausible records, with their failure reasons and number of ``copies``."""
    implausible_df = with_age_years(records_df).where(~is_plausible())
    distinct_df = count_duplicates(
        implausible_df, [*output_columns, *RECORDED_MEASURES]
    )
    return with_age_years(distinct_df).select(
        *output_columns,
        *(reason.alias(name) for name, reason in failure_reason_columns().items()),
        "copies",
    )


def missing_values(quality_totals_df: DataFrame) -> DataFrame:
    """Count missing values per column for ``raw`` and ``plausible`` records from :func:`aggregate_quality_totals`."""
    return missing_counts(quality_totals_df, RECORD_COLUMNS, ["raw", "plausible"])


def duplicate_counts(record_counts_df: DataFrame) -> DataFrame:
    """Summarize duplicates with and without the id, given distinct records and their ``copies`` counts."""
    value_counts_df = record_counts_df.groupBy(*RECORDED_VALUES).agg(
        F.sum("copies").alias("copies")
    )
    return summarize_duplicates(
        {"with_id": record_counts_df, "without_id": value_counts_df}
    )


def rule_agreement(records_df: DataFrame) -> DataFrame:
    """Count records for each pass/fail combination of the four rule sets."""
    rule_sets = {
        "training_ok": rules.TRAINING_CHECKS,
        "api_ok": rules.API_CHECKS,
        "predictor_ok": rules.PREDICTOR_CHECKS,
        "form_ok": rules.FORM_CHECKS,
    }
    inputs = with_age_years(records_df).withColumn("bmi", bmi())
    counts_df = inputs.groupBy(
        *(passes_checks(checks).alias(name) for name, checks in rule_sets.items())
    ).agg(F.count("*").alias("row_count"))
    # The unpartitioned window is safe because there are at most 16 rows.
    return counts_df.withColumn(
        "percent", percent("row_count", F.sum("row_count").over(Window.partitionBy()))
    )


def retention(
    records_df: DataFrame, by: Sequence[str], key: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Count implausible, duplicate and retained rows per group."""
    flagged_df = with_age_years(records_df).withColumn("kept", is_plausible())
    # Implausible rows are only counted, so null their keys to let partial aggregation combine them before the shuffle.
    masked_key = (F.when(F.col("kept"), F.col(name)) for name in key)
    key_counts_df = flagged_df.groupBy(*by, "kept", *masked_key).agg(
        F.count("*").alias("copies")
    )
    counts_df = key_counts_df.groupBy(*by).agg(
        F.expr("coalesce(sum(copies), 0) AS raw_rows"),
        F.expr("coalesce(sum(IF(kept, 0, copies)), 0) AS implausible_rows"),
        F.expr("coalesce(sum(IF(kept, copies - 1, 0)), 0) AS repeated_rows"),
        F.expr("count_if(kept) AS kept_rows"),
    )
    return counts_df.withColumn("kept_percent", percent("kept_rows", "raw_rows"))


def stage_totals(records_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return a single row with each stage's row count and the number of missing cells in the raw records."""
    missing_cells_sql = " + ".join(
        f"count_if({_is_missing(name)})" for name in RECORD_COLUMNS
    )
    return merge_aggregates(
        with_age_years(records_df).agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_plausible()).alias("plausible_rows"),
            F.expr(missing_cells_sql).alias("missing_cells"),
        ),
        clean_df.agg(
            F.count("*").alias("clean_rows"),
            F.count_if(passes_checks(map(present, CODES))).alias("complete_rows"),
        ),
    )


def funnel(totals_df: DataFrame) -> DataFrame:
    """Report retained rows, removed rows and column count per preprocessing stage from :func:`stage_totals`."""
    stages = (
        ("raw", "raw_rows", RECORD_COLUMNS),
        ("plausible", "plausible_rows", CLEAN_COLUMNS),
        ("distinct", "clean_rows", CLEAN_COLUMNS),
        ("engineered", "clean_rows", ENGINEERED_COLUMNS),
        ("assembled", "complete_rows", PROCESSED_COLUMNS),
    )
    previous_count_cols = ["raw_rows", *(count_col for _, count_col, _ in stages)]
    return totals_df.select(
        explode_rows(
            {
                "stage": stage,
                "stage_no": index + 1,
                "row_count": F.col(count_col),
                "removed": F.expr(f"{previous_count_cols[index]} - {count_col}"),
                "percent_of_raw": percent(count_col, "raw_rows"),
                "column_count": len(columns),
            }
            for index, (stage, count_col, columns) in enumerate(stages)
        )
    )


def scorecard(
    totals_df: DataFrame,
    frequencies: Frequencies,
    score_overrides: Mapping[str, float] | None = None,
) -> DataFrame:
    """Score and grade completeness, validity, consistency and accuracy, and their mean as ``overall``.

    ``totals_df`` comes from :func:`stage_totals` and ``frequencies`` from the clean records. ``score_overrides``
    replaces the computed score of any dimension that is assessed separately.
    """
    outlier_totals_df = box_statistics(frequencies).agg(
        F.expr("coalesce(sum(n), 0) AS measured"),
        F.expr("coalesce(sum(outliers), 0) AS outliers"),
    )
    total_cells = F.col("raw_rows") * len(RECORD_COLUMNS)
    ratios = {
        "completeness": (total_cells - F.col("missing_cells"), total_cells),
        "validity": (F.col("plausible_rows"), F.col("raw_rows")),
        "consistency": (F.col("clean_rows"), F.col("plausible_rows")),
        "accuracy": (F.expr("measured - outliers"), F.col("measured")),
    }

    def build_score_only_row(score: Column) -> dict:
        return {
            "good": F.lit(None).cast("bigint"),
            "total": F.lit(None).cast("bigint"),
            "score": score,
        }

    rows = {
        name: {"good": passed, "total": total, "score": percent(passed, total)}
        for name, (passed, total) in ratios.items()
    }
    rows.update(
        {
            name: build_score_only_row(F.lit(float(score)))
            for name, score in (score_overrides or {}).items()
        }
    )
    rows["overall"] = build_score_only_row(
        sum(row["score"] for row in rows.values()) / len(rows)
    )
    scores_df = merge_aggregates(totals_df, outlier_totals_df).select(
        explode_rows({"dimension": name, **row} for name, row in rows.items())
    )
    return scores_df.withColumn(
        "grade", bucketize(F.col("score"), GRADE_THRESHOLDS, GRADES)
    )
