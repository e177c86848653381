"""Clinical measures, categories and risk scores derived from patient inputs.

The expressions read the standard column names of :mod:`pulseframe.schema` and expect values that have
passed validation. The buckets are model features, not clinical guidance.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseframe.functions.choices import bucketize, bucket_index, first_match

DAYS_PER_YEAR = 365

# Blood pressure buckets in ascending order. The first match applies; unmatched readings fall into a final bucket.
# Serving splits the highest training bucket in two.
PRESSURE_BANDS = (
    "ap_hi < 120 AND ap_lo < 80",
    "ap_hi < 130 AND ap_lo < 80",
    "ap_hi < 140 OR ap_lo < 90",
)
PRESSURE_LABELS = ("normal", "elevated", "stage_1", "stage_2")
SERVING_PRESSURE_BANDS = (*PRESSURE_BANDS, "ap_hi < 180 OR ap_lo < 120")

# Risk scores and explanations use the more severe reading, so 170/85 is stage 2 here but stage 1 above.
STAGE_1_PRESSURE = "ap_hi >= 130 OR ap_lo >= 80"
STAGE_2_PRESSURE = "ap_hi >= 140 OR ap_lo >= 90"
CRISIS_PRESSURE = "ap_hi >= 180 OR ap_lo >= 120"

# Lower bounds of the age buckets (in years) and the BMI buckets.
AGE_THRESHOLDS = (40, 55, 65)
AGE_LABELS = ("young", "middle_aged", "senior", "elderly")
SERVING_AGE_THRESHOLDS = (40, 50, 60)
BMI_THRESHOLDS = (18.5, 25, 30)
BMI_LABELS = ("underweight", "normal", "overweight", "obese")
BMI_SCORE_THRESHOLDS = (25, 30)

MAX_RISK_SCORE = 10
_INT_MIN = -(2**31)


def age_years() -> Column:
    """Convert age in days to fractional years, assuming 365 days per year."""
    return F.col("age") / DAYS_PER_YEAR


def bmi() -> Column:
    """Return the body mass index in kg/m^2, or null if height is 0."""
    height_m = F.col("height") / 100
    return F.try_divide("weight", height_m * height_m)


def pulse_pressure() -> Column:
    """Return systolic minus diastolic pressure."""
    return F.col("ap_hi").cast("double") - F.col("ap_lo")


def _bucketize_pressure(conditions: Sequence[str], labels: Sequence) -> Column:
    null_case = ("ap_hi IS NULL OR ap_lo IS NULL", None)
    return first_match([null_case, *zip(conditions, labels)], otherwise=labels[-1])


def bp_code() -> Column:
    """Return the blood pressure category as an index from 0 to 3."""
    return _bucketize_pressure(PRESSURE_BANDS, range(len(PRESSURE_LABELS)))


def bp_category() -> Column:
    """Return the blood pressure category label."""
    return _bucketize_pressure(PRESSURE_BANDS, PRESSURE_LABELS)


def age_group() -> Column:
    """Return the age group label."""
    return bucketize(F.col("age_years"), AGE_THRESHOLDS, AGE_LABELS)


def bmi_category() -> Column:
    """Return the category label for the ``bmi`` column."""
    return bucketize(F.col("bmi"), BMI_THRESHOLDS, BMI_LABELS)


def risk_score() -> Column:
    """Sum training risk points for age, ``bmi``, blood pressure, lab results and lifestyle, capped at 10.

    Unknown cholesterol or glucose codes score 0. Lifestyle values are used as is; a missing one makes the score null.
    """
    points = [
        bucket_index(F.col("age_years"), AGE_THRESHOLDS),
        bucket_index(F.col("bmi"), BMI_SCORE_THRESHOLDS),
        first_match([(STAGE_2_PRESSURE, 2), (STAGE_1_PRESSURE, 1)], otherwise=0),
        *(
            first_match([(f"{name} = 3", 2), (f"{name} = 2", 1)], otherwise=0)
            for name in ("cholesterol", "gluc")
        ),
    ]
    lifestyle_points = F.expr("double(smoke) + alco + 1 - active")
    clamped_score = F.greatest(
        F.least(sum(points, lifestyle_points), F.lit(MAX_RISK_SCORE)), F.lit(_INT_MIN)
    )
    return F.when(lifestyle_points.isNotNull(), clamped_score.cast("int"))


def serving_indexes() -> dict[str, Column]:
    """Return fixed ordinal indexes of blood pressure, age and ``bmi`` for models without a fitted encoding."""
    return {
        "bp_category_idx": _bucketize_pressure(
            SERVING_PRESSURE_BANDS, range(len(SERVING_PRESSURE_BANDS) + 1)
        ),
        "age_group_idx": bucket_index(F.col("age_years"), SERVING_AGE_THRESHOLDS),
        "bmi_category_idx": bucket_index(F.col("bmi"), BMI_THRESHOLDS),
    }


def lifestyle_score() -> Column:
    """Return the weighted sum of lab results and lifestyle flags used in serving, from 0 to 14 for valid codes."""
    return F.expr(
        "2 * (cholesterol - 1D) + 2 * (gluc - 1D) + 3D * smoke + alco + 2 * (1D - active)"
    )
