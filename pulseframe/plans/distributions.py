"""Queries that compute descriptive statistics of the clean records for the exploration charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions.clinical import bp_code
from pulseframe.jobs import explore
from pulseframe.operators import outliers, profiling, sketches
from pulseframe.operators.correlation import correlations
from pulseframe.operators.densities import density
from pulseframe.operators.frequencies import QUARTILES, Frequencies
from pulseframe.operators.histograms import histogram, pair_histogram, value_ranges
from pulseframe.operators.reshape import fill_missing_rows
from pulseframe.plans.inputs import read_clean_patients, read_raw_patients
from pulseframe.schema import (
    CATEGORIES,
    CODES,
    DERIVED_MEASURES,
    INPUTS,
    LABEL,
    MEASURES,
)
from pulseframe.screening import exploration
from pulseframe.screening.features import (
    fit_and_clip_outliers,
    with_categories,
    with_derived_measures,
)
from pulseframe.screening.records import filter_labelled, filter_plausible
from pulseframe.session import new_scratch_folder, write_scratch_table
from pulseframe.sources.tables import table_path

CLASS_BINS = 30
MEASURE_PAIRS = (
    ("height", "weight"),
    ("age_years", "ap_hi"),
    ("age_years", "ap_lo"),
    ("ap_hi", "ap_lo"),
)
CELLS_PER_BANDWIDTH = 16


def _measure_frequencies(spark: SparkSession, data_dir: str) -> Frequencies:
    return Frequencies.of(read_clean_patients(spark, data_dir), MEASURES)


def _measure_frequencies_by_label(spark: SparkSession, data_dir: str) -> Frequencies:
    return exploration.measure_frequencies_by_label(
        read_clean_patients(spark, data_dir)
    )


def _load_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clipped = fit_and_clip_outliers(
        read_clean_patients(spark, data_dir).select(*MEASURES, LABEL)
    )
    return with_categories(clipped).withColumn("bp_code", bp_code())


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return its per-measure summary."""
    return explore.explore(
        spark,
        table_path(data_dir, "patients"),
        new_scratch_folder(spark, "exploration"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each class and whether the class imbalance needs correcting."""
    return profiling.class_balance(read_clean_patients(spark, data_dir), LABEL)


def class_means_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean and median age, body size and blood pressure between patients with and without disease."""
    return exploration.class_means_and_medians(
        _measure_frequencies_by_label(spark, data_dir)
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute automatically binned histograms of the five measures, with their means and medians."""
    return exploration.histograms(_measure_frequencies(spark, data_dir))


def histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of the five measures, with 30 bins over each class's range."""
    return histogram(
        exploration.measure_frequencies_by_label(
            filter_labelled(read_clean_patients(spark, data_dir))
        ),
        CLASS_BINS,
    )


def derived_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the BMI and pulse pressure model features, after clipping."""
    return histogram(
        Frequencies.of(
            _load_engineered_features(spark, data_dir), DERIVED_MEASURES, "feature"
        )
    )


def capping_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's histogram before and after clipping, to show values accumulating at the IQR fences."""
    return histogram(
        exploration.before_and_after_clipping(_measure_frequencies(spark, data_dir))
    )


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class 2D histograms (30 by 30 bins) for four pairs of measures, in place of scatter plots."""
    # Duplicates don't affect the minimum or maximum, so compute the ranges without deduplicating.
    ranges = value_ranges(
        filter_labelled(filter_plausible(read_raw_patients(spark, data_dir))), MEASURES
    )
    return pair_histogram(
        filter_labelled(read_clean_patients(spark, data_dir)),
        MEASURE_PAIRS,
        ranges,
        CLASS_BINS,
        [LABEL],
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density curves of the five measures, including values scaled to overlay their histograms."""
    return exploration.curves(_measure_frequencies(spark, data_dir))


def approx_derived_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close approximations of the BMI and pulse pressure density curves after clipping."""
    frequencies = Frequencies.of(
        _load_engineered_features(spark, data_dir), DERIVED_MEASURES, "feature"
    )
    curves = density(
        frequencies, exploration.CURVE_POINTS, cells_per_bandwidth=CELLS_PER_BANDWIDTH
    )
    return curves.select("feature", "point_no", "x", "density")


def violin_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density and quartiles of each clipped measure per class."""
    return exploration.violin_statistics(_measure_frequencies_by_label(spark, data_dir))


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each measure's skewness and kurtosis, and whether it may need a transform."""
    return profiling.shape_statistics(read_clean_patients(spark, data_dir), MEASURES)


def derived_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of BMI, pulse pressure and the blood pressure code after clipping."""
    features = (*DERIVED_MEASURES, "bp_code")
    summary = Frequencies.of(
        _load_engineered_features(spark, data_dir), features, "feature"
    ).describe()
    return fill_missing_rows(summary, "feature", features, zeros=["n"]).select(
        "feature", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's box plot quartiles, whiskers and outlier counts, overall and per class."""
    return exploration.cohort_box_statistics(
        _measure_frequencies_by_label(spark, data_dir)
    )


def box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the box plot whiskers with their counts, overall and per class."""
    return outliers.outlying_values(
        exploration.group_by_cohort(_measure_frequencies_by_label(spark, data_dir))
    )


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's IQR fences and count the values outside them."""
    return exploration.outlier_counts(_measure_frequencies(spark, data_dir))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences for the measures and BMI from approximate quartiles, with exact counts outside them."""
    measures = write_scratch_table(
        read_clean_patients(spark, data_dir).select(*MEASURES)
    )
    return outliers.approximate_outliers(
        with_derived_measures(measures), (*MEASURES, "bmi")
    )


def approx_quartiles_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure per clinic, to detect measurement differences between sites."""
    return sketches.approximate_quartiles(
        read_clean_patients(spark, data_dir), MEASURES, ["clinic_id"]
    )


def capping_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's box plot statistics before and after clipping, and count the clipped values."""
    return exploration.clipping_effect(_measure_frequencies(spark, data_dir))


def code_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the six coded columns per class."""
    return exploration.code_counts(read_clean_patients(spark, data_dir))


def pressure_codes_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per blood pressure code and class, after clipping."""
    return (
        filter_labelled(_load_engineered_features(spark, data_dir))
        .groupBy("bp_code", LABEL)
        .agg(F.count("*").alias("row_count"))
    )


def category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the blood pressure, age and BMI categories against the disease label."""
    unpivoted = filter_labelled(_load_engineered_features(spark, data_dir)).unpivot(
        LABEL, list(CATEGORIES), "category", "label"
    )
    counts = (
        F.count_if(F.col(LABEL) == label).alias(cohort)
        for label, cohort in exploration.COHORTS.items()
    )
    return unpivoted.groupBy("category", "label").agg(*counts)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the eleven inputs and the label."""
    return exploration.input_correlations(read_clean_patients(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eleven inputs by correlation with the disease label, from most negative to most positive."""
    pairs = correlations(
        read_clean_patients(spark, data_dir),
        [(name, LABEL) for name in INPUTS],
        coded=[*CODES, LABEL],
    )
    rank = F.row_number().over(
        Window.orderBy(F.asc_nulls_last("correlation"), "column_a")
    )
    return pairs.select(
        F.col("column_a").alias("feature"), "correlation", rank.alias("place")
    )


def risk_factor_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk factor's prevalence and associated disease rate."""
    return exploration.factor_prevalence(read_clean_patients(spark, data_dir))
