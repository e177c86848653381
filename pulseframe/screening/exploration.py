"""Exploratory reports on the clean records: measure distributions and their relationship to disease.

Most reports take precomputed frequencies rather than rows, so that they can share a single scan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.choices import first_match, non_empty_strings
from pulseframe.functions.explanations import risk_factor_names
from pulseframe.functions.numeric import percent
from pulseframe.operators.correlation import correlations, lower_triangle
from pulseframe.operators.densities import density
from pulseframe.operators.frequencies import QUARTILES, Frequencies
from pulseframe.operators.histograms import automatic_bin_count, histogram
from pulseframe.operators.outliers import box_statistics, clipped_value, fit_fences
from pulseframe.operators.profiling import value_counts
from pulseframe.operators.reshape import fill_missing_rows
from pulseframe.schema import CODES, INPUTS, LABEL, MEASURES
from pulseframe.screening.features import with_derived_measures
from pulseframe.screening.records import filter_labelled

COHORTS = {0: "healthy", 1: "disease"}

# Grid sizes for density curves and violin plots, and how many bandwidths a violin extends past the data range.
CURVE_POINTS = 200
VIOLIN_POINTS = 100
VIOLIN_OVERHANG = 2.0


def measure_frequencies_by_label(clean_df: DataFrame) -> Frequencies:
    """Compute the frequencies of the five measures by label, including unknown labels."""
    return Frequencies.of(clean_df, MEASURES, by=[LABEL])


def histograms(frequencies: Frequencies) -> DataFrame:
    """Compute an automatically binned histogram for each measure, with its mean and median."""
    return histogram(frequencies).join(
        frequencies.summary.select("measure", "mean", "median"), "measure"
    )


def curves(frequencies: Frequencies) -> DataFrame:
    """Compute each measure's density curve, with a ``scaled_count`` to overlay on :func:`histograms`."""
    histogram_area = F.expr("n * (max_value - min_value)") / automatic_bin_count()
    scaled_count = (F.col("density") * histogram_area).alias("scaled_count")
    return density(frequencies, CURVE_POINTS).select(
        "measure", "point_no", "x", "density", scaled_count
    )


def outlier_counts(frequencies: Frequencies) -> DataFrame:
    """Return each measure's quartiles, IQR fences, and outlier count and percentage."""
    box_stats_df = fill_missing_rows(
        box_statistics(frequencies), "measure", MEASURES, zeros=["outliers"]
    )
    outlier_percent = percent("outliers", "n").alias("percent")
    return box_stats_df.select(
        "measure", "q1", "q3", "lower_fence", "upper_fence", "outliers", outlier_percent
    )


def group_by_cohort(frequencies_by_label: Frequencies) -> Frequencies:
    """Regroup the frequencies into the ``healthy``, ``disease`` and ``all`` cohorts."""
    label_cohort = first_match(
        (F.col(LABEL) == label, cohort) for label, cohort in COHORTS.items()
    )
    return frequencies_by_label.regroup(
        "measure",
        "cohort",
        cohort=F.explode(non_empty_strings([F.lit("all"), label_cohort])),
    )


def cohort_box_statistics(frequencies_by_label: Frequencies) -> DataFrame:
    """Compute box plot statistics for each measure and cohort."""
    return box_statistics(group_by_cohort(frequencies_by_label)).select(
        "measure",
        "cohort",
        "n",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "fliers_low",
        "fliers_high",
    )


def class_means_and_medians(frequencies_by_label: Frequencies) -> DataFrame:
    """Return one row per class with its row count and the mean and exact median of each measure."""
    pivot_exprs = (
        F.expr(
            f"max(IF(measure = '{measure}', {statistic}, NULL)) AS {statistic}_{measure}"
        )
        for measure in MEASURES
        for statistic in ("mean", "median")
    )
    summary_df = frequencies_by_label.where(F.col(LABEL).isin(*COHORTS)).describe()
    return summary_df.groupBy(LABEL).agg(F.max("n").alias("row_count"), *pivot_exprs)


def violin_statistics(frequencies_by_label: Frequencies) -> DataFrame:
    """Compute density and quartiles per measure and class, after clipping to fences fitted on all clean records."""
    fences = fit_fences(frequencies_by_label.regroup("measure"), MEASURES)
    class_frequencies = frequencies_by_label.where(F.col(LABEL).isin(*COHORTS))
    clipped_frequencies = class_frequencies.regroup(
        "measure", LABEL, value=clipped_value("measure", fences)
    )
    density_df = density(clipped_frequencies, VIOLIN_POINTS, VIOLIN_OVERHANG)
    return density_df.select("measure", LABEL, "point_no", "x", "density", *QUARTILES)


def before_and_after_clipping(frequencies: Frequencies) -> Frequencies:
    """Return frequencies ``before`` and ``after`` clipping, keyed by ``stage``. Clips distinct values, not rows."""
    clipped_col = clipped_value("measure", fit_fences(frequencies, MEASURES))
    return frequencies.regroup(
        "measure",
        "stage",
        stage=F.explode(F.lit(["before", "after"])),
        value=F.when(F.col("stage") == "after", clipped_col).otherwise(F.col("value")),
    )


def clipping_effect(frequencies: Frequencies) -> DataFrame:
    """Compute box plot statistics before and after clipping, and the number of clipped values."""
    outliers_before = F.max(F.expr("IF(stage = 'before', outliers, 0)")).over(
        Window.partitionBy("measure")
    )
    return box_statistics(before_and_after_clipping(frequencies)).select(
        "measure",
        "stage",
        "min_value",
        *QUARTILES,
        "max_value",
        "whisker_low",
        "whisker_high",
        F.col("outliers").alias("fliers"),
        F.when(F.col("stage") == "after", outliers_before)
        .otherwise(0)
        .alias("clipped"),
    )


def code_counts(clean_df: DataFrame) -> DataFrame:
    """Compute per-class value counts for each coded column."""
    return value_counts(
        filter_labelled(clean_df), CODES, "column_name", "code", by=[LABEL]
    )


def input_correlations(clean_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the eleven inputs and the label."""
    return correlations(
        clean_df, lower_triangle([*INPUTS, LABEL]), coded=[*CODES, LABEL]
    )


def factor_prevalence(clean_df: DataFrame) -> DataFrame:
    """Compute each risk factor's prevalence and disease rate in labelled records, using ``none`` for no factors."""
    labelled_df = with_derived_measures(filter_labelled(clean_df)).withColumn(
        "factors", F.array_join(risk_factor_names(), " ")
    )
    # There are fewer than 3,000 factor combinations, which bounds the data size after this aggregation.
    combinations_df = labelled_df.groupBy("factors").agg(
        F.count("*").alias("row_count"), F.sum(LABEL).alias("positives")
    )
    factors_df = combinations_df.withColumn(
        "all_rows", F.sum("row_count").over(Window.partitionBy())
    ).withColumn(
        "factor", F.explode(F.expr("split(IF(factors = '', 'none', factors), ' ')"))
    )
    totals_df = factors_df.groupBy("factor", "all_rows").agg(
        F.sum("row_count").alias("row_count"), F.sum("positives").alias("positives")
    )
    return totals_df.select(
        "factor",
        "row_count",
        percent("row_count", "all_rows").alias("percent"),
        "positives",
        F.expr("positives / row_count AS disease_rate"),
    )
