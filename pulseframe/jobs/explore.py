"""Generate exploratory analysis and data quality reports for a table of examination records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.duplicates import count_duplicates
from pulseframe.operators.frequencies import Frequencies
from pulseframe.operators.profiling import (
    class_balance,
    profile_columns,
    shape_statistics,
)
from pulseframe.schema import LABEL, MEASURES, RECORD_COLUMNS, RECORDED_VALUES
from pulseframe.screening import exploration, quality
from pulseframe.screening.records import clean_records, filter_plausible, with_age_years
from pulseframe.session import materialize, releases_scratch, write_scratch_table
from pulseframe.sources.tables import read_as, write_reports


@releases_scratch
def explore(spark: SparkSession, patients: str, results: str) -> DataFrame:
    """Write twelve report tables profiling the raw and cleaned records, and return a summary per measure."""
    records_df = read_as(spark, patients, "patients").select(*RECORD_COLUMNS)
    clean_df = with_age_years(
        write_scratch_table(
            count_duplicates(filter_plausible(records_df), RECORD_COLUMNS)
        )
    )
    quality_totals_df = materialize(quality.aggregate_quality_totals(records_df))
    frequencies_by_label = exploration.measure_frequencies_by_label(clean_df)
    measure_frequencies = frequencies_by_label.regroup("measure")
    report_builders = {
        "column_profile": lambda: profile_columns(records_df, RECORDED_VALUES),
        "duplicate_report": lambda: quality.duplicate_counts(clean_df),
        "measure_histograms": lambda: exploration.histograms(measure_frequencies),
        "box_stats": lambda: exploration.cohort_box_statistics(frequencies_by_label),
        "correlation_matrix": lambda: exploration.input_correlations(clean_df),
        "class_means_medians": lambda: exploration.class_means_and_medians(
            frequencies_by_label
        ),
        "rule_violation_counts": lambda: quality.violation_counts(quality_totals_df),
        "missing_value_counts": lambda: quality.missing_values(quality_totals_df),
        "class_balance": lambda: class_balance(clean_df, LABEL),
        "code_counts_by_class": lambda: exploration.code_counts(clean_df),
        "distribution_shape": lambda: shape_statistics(clean_df, MEASURES),
        "iqr_outlier_counts": lambda: exploration.outlier_counts(measure_frequencies),
    }
    return _summarize_reports(write_reports(spark, report_builders, results))


def _summarize_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Join the written reports into summary statistics for each measure."""
    stats_df = (
        reports["measure_histograms"]
        .groupBy("measure", "mean", "median")
        .agg(F.sum("row_count").alias("n"))
    )
    correlations_df = reports["correlation_matrix"].where(F.col("column_a") == LABEL)
    cohort_mean_exprs = (
        F.expr(f"max(IF({LABEL} = {label}, class_mean, NULL)) AS mean_{cohort}")
        for label, cohort in exploration.COHORTS.items()
    )
    class_means_df = (
        reports["class_means_medians"]
        .withColumnsRenamed({f"mean_{name}": name for name in MEASURES})
        .unpivot(LABEL, list(MEASURES), "measure", "class_mean")
        .groupBy("measure")
        .agg(*cohort_mean_exprs)
    )
    return (
        reports["distribution_shape"]
        .join(reports["iqr_outlier_counts"], "measure")
        .join(
            correlations_df.selectExpr(
                "column_b AS measure", "correlation AS cardio_corr"
            ),
            "measure",
        )
        .join(stats_df, "measure", "left")
        .select(
            "measure",
            "n",
            "mean",
            "median",
            "skewness",
            "kurtosis",
            "cardio_corr",
            "outliers",
        )
        .join(class_means_df, "measure", "left")
        .fillna(0, "n")
    )


@releases_scratch
def report_quality(spark: SparkSession, patients: str, results: str) -> DataFrame:
    """Write the ``scorecard``, ``stage_funnel`` and ``class_balance`` quality reports, and return the scorecard."""
    records_df = read_as(spark, patients, "patients").select(*RECORD_COLUMNS)
    clean_df = write_scratch_table(clean_records(records_df))
    totals_df = materialize(quality.stage_totals(records_df, clean_df))
    report_builders = {
        "scorecard": lambda: quality.scorecard(
            totals_df, Frequencies.of(clean_df, MEASURES)
        ),
        "stage_funnel": lambda: quality.funnel(totals_df),
        "class_balance": lambda: class_balance(clean_df, LABEL),
    }
    return write_reports(spark, report_builders, results)["scorecard"]
