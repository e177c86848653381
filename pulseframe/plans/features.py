"""Queries that clip outliers and derive, encode and standardize features."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.clinical import bp_code, risk_score
from pulseframe.functions.numeric import double_array
from pulseframe.jobs import prepare
from pulseframe.operators.drift import compute_drift
from pulseframe.operators.evaluation import (
    classification_metrics,
    count_scores,
    roc_points,
)
from pulseframe.operators.frequencies import Frequencies
from pulseframe.operators.histograms import histogram
from pulseframe.operators.indexing import rank_labels_by_frequency
from pulseframe.operators.outliers import clip
from pulseframe.operators.scaling import Scaling, fit_scaling
from pulseframe.plans.inputs import (
    read_accepted_requests,
    read_clean_patients,
    read_encoded_patients,
)
from pulseframe.schema import (
    ALL_FEATURES,
    CATEGORIES,
    CATEGORY_INDEXES,
    CLEAN_COLUMNS,
    DERIVED_MEASURES,
    INPUTS,
    LABEL,
    MEASURES,
)
from pulseframe.screening import features
from pulseframe.screening.features import (
    Encoding,
    fit_and_clip_outliers,
    with_categories,
)
from pulseframe.screening.records import filter_labelled
from pulseframe.session import new_scratch_folder, write_scratch_table
from pulseframe.sources import files
from pulseframe.sources.tables import table_path

RISK_SCORE_BINS = 11


def capped_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each measure of the clean records to its IQR fences, and count the clipped measures per record."""
    records = write_scratch_table(
        read_clean_patients(spark, data_dir).select(*CLEAN_COLUMNS)
    )
    fences = features.fit_measure_fences(records)
    clipped_count = sum(
        fence.excludes(F.col(name)).cast("int") for name, fence in fences.items()
    )
    return clip(records.withColumn("clipped_count", clipped_count), fences)


def patient_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive BMI, pulse pressure and the blood pressure, age and BMI categories for each clean, clipped record."""
    clipped = fit_and_clip_outliers(
        read_clean_patients(spark, data_dir).select("id", *MEASURES)
    )
    return with_categories(clipped).select(
        "id", *DERIVED_MEASURES, bp_code().alias("bp_code"), *CATEGORIES
    )


def patient_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive, rule-based risk score for each clean, clipped record."""
    clipped = fit_and_clip_outliers(
        read_clean_patients(spark, data_dir).select("id", LABEL, *INPUTS)
    )
    return features.with_derived_measures(clipped).select(
        "id", LABEL, risk_score().alias("risk_score")
    )


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the rule-based risk score for each class."""
    frequencies = Frequencies.of(
        filter_labelled(patient_risk_scores(spark, data_dir)),
        ["risk_score"],
        by=[LABEL],
    )
    return histogram(frequencies, RISK_SCORE_BINS).drop("measure")


def risk_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve and AUC of the rule-based risk score, as a baseline for trained models."""
    counts = count_scores(
        patient_risk_scores(spark, data_dir), F.col("risk_score"), LABEL
    )
    roc_auc = F.lit(classification_metrics(counts).first().roc_auc).cast("double")
    points = roc_points(counts, drop_redundant=False).where("threshold IS NOT NULL")
    return points.select(
        F.col("threshold").alias("cutoff"),
        "tp",
        "fp",
        "tpr",
        "fpr",
        roc_auc.alias("roc_auc"),
    )


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency-based index of each category label."""
    return rank_labels_by_frequency(
        with_categories(
            fit_and_clip_outliers(
                read_clean_patients(spark, data_dir).select(*MEASURES)
            )
        ),
        CATEGORIES,
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered array of 17 training features for each usable record."""
    return read_encoded_patients(spark, data_dir).rows.select(
        "id", LABEL, double_array(ALL_FEATURES).alias("features")
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 standardized features as separate columns."""
    encoded = read_encoded_patients(spark, data_dir).rows
    return encoded.select("id", LABEL, *fit_scaling(encoded, ALL_FEATURES).as_columns())


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six derived features for each accepted request, using the scoring service's fixed bins."""
    encoded = features.with_serving_features(read_accepted_requests(spark, data_dir))
    lifestyle_score = F.col("risk_score").cast("int").alias("lifestyle_score")
    return encoded.select(
        "request_id", *DERIVED_MEASURES, *CATEGORY_INDEXES, lifestyle_score
    )


def encode_requests_as_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode accepted requests with the saved IQR fences, category indexes and scaling fitted on the training data."""
    feature_table = read_encoded_patients(spark, data_dir)
    encoder_path = f"{new_scratch_folder(spark, 'encoder')}/encoder.json"
    fitted_params = {
        "encoding": feature_table.encoding.to_document(),
        "scaling": asdict(fit_scaling(feature_table.rows, ALL_FEATURES)),
    }
    files.write_json(spark, encoder_path, fitted_params)

    loaded_params = files.read_json(spark, encoder_path)
    encoded = Encoding.from_document(loaded_params["encoding"]).apply(
        read_accepted_requests(spark, data_dir)
    )
    has_known_categories = features.has_indexes()
    return encoded.select(
        "request_id",
        (~has_known_categories).alias("unseen_category"),
        F.when(has_known_categories, double_array(ALL_FEATURES)).alias("features"),
        F.when(
            has_known_categories, Scaling(**loaded_params["scaling"]).as_array()
        ).alias("scaled_features"),
    )


def encoding_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature skew between the fitted training encoding and the fixed serving bins on the same records."""
    inputs = write_scratch_table(read_clean_patients(spark, data_dir).select(*INPUTS))
    return features.compare_encodings(
        features.filter_complete(inputs), Encoding.fit(inputs)
    )


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the training data and accepted requests, including counts outside the training range."""
    training_records = features.filter_complete(
        filter_labelled(read_clean_patients(spark, data_dir))
    )
    report = compute_drift(
        training_records, read_accepted_requests(spark, data_dir), INPUTS
    )
    return report.toDF(
        *(
            name.replace("baseline", "training").replace("current", "request")
            for name in report.columns
        )
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the source CSV files and return its 25-column output table."""
    return prepare.prepare(
        spark,
        table_path(data_dir, "patient_lines"),
        new_scratch_folder(spark, "processed"),
    )


def load_or_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training input before (source ``raw``) and after (``processed``) the processed table is written."""
    source_path = table_path(data_dir, "patient_lines")
    processed_path = new_scratch_folder(spark, "processed")

    def load_training_rows() -> DataFrame:
        feature_table = prepare.load_training_input(spark, processed_path, source_path)
        return feature_table.rows.select(
            F.lit("processed" if feature_table.encoding else "raw").alias("source"),
            "id",
            LABEL,
            F.lit(len(feature_table.features)).alias("feature_count"),
            double_array(feature_table.features).alias("features"),
        )

    raw_rows = load_training_rows()
    prepare.prepare(spark, source_path, processed_path)
    return raw_rows.unionByName(load_training_rows())
