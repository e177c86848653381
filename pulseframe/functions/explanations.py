"""Rule-based risk factors and the prediction explanations built from them."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseframe.functions.choices import bucketize, first_match, non_empty_strings
from pulseframe.functions.clinical import (
    CRISIS_PRESSURE,
    STAGE_1_PRESSURE,
    STAGE_2_PRESSURE,
)
from pulseframe.functions.numeric import round_half_even


class RiskFactor(NamedTuple):
    """A risk factor rule. A ``{}`` in ``wording`` is a placeholder for its category's value, such as BMI or age."""

    name: str
    condition: str
    wording: str


# Risk factors by category, in display order. Only the first match in each category applies.
RISK_FACTORS = {
    "pressure": (
        RiskFactor("pressure_crisis", CRISIS_PRESSURE, "pressure crisis"),
        RiskFactor("pressure_stage_2", STAGE_2_PRESSURE, "pressure stage 2"),
        RiskFactor("pressure_stage_1", STAGE_1_PRESSURE, "pressure stage 1"),
    ),
    "cholesterol": (
        RiskFactor(
            "cholesterol_very_high", "cholesterol >= 3", "cholesterol very high"
        ),
        RiskFactor(
            "cholesterol_above_normal", "cholesterol = 2", "cholesterol above normal"
        ),
    ),
    "glucose": (
        RiskFactor("glucose_very_high", "gluc >= 3", "glucose very high"),
        RiskFactor("glucose_above_normal", "gluc = 2", "glucose above normal"),
    ),
    "bmi": (
        RiskFactor("obese", "bmi >= 30", "obese (BMI {})"),
        RiskFactor("overweight", "bmi >= 25", "overweight (BMI {})"),
    ),
    "smoking": (RiskFactor("smoking", "smoke = 1", "smoking"),),
    "alcohol": (RiskFactor("alcohol", "alco = 1", "alcohol"),),
    "activity": (RiskFactor("inactive", "active = 0", "inactive"),),
    "age": (
        RiskFactor("advanced_age", "age_years >= 60", "advanced age ({})"),
        RiskFactor("middle_age", "age_years >= 50", "middle age ({})"),
    ),
}

# Probability thresholds between the low-, moderate- and high-risk messages.
TONE_THRESHOLDS = (0.5, 0.7)


def risk_factor_names() -> Column:
    """Return the names of a patient's risk factors. Requires the input columns and ``bmi``."""
    return non_empty_strings(
        first_match((factor.condition, factor.name) for factor in factors)
        for factors in RISK_FACTORS.values()
    )


def risk_reasons() -> Column:
    """Return descriptions of a patient's risk factors. Requires the input columns and ``bmi``."""
    display_values = {
        "bmi": round_half_even(F.col("bmi"), 1).cast("string"),
        "age": F.col("age_years").try_cast("int").cast("string"),
    }

    def format_reason(factor: RiskFactor, category: str) -> Column | str:
        prefix, placeholder, suffix = factor.wording.partition("{}")
        return (
            _build_sentence(prefix, display_values[category], suffix)
            if placeholder
            else factor.wording
        )

    return non_empty_strings(
        first_match(
            (factor.condition, format_reason(factor, category)) for factor in factors
        )
        for category, factors in RISK_FACTORS.items()
    )


def explanation(
    disease_prob: Column, reasons: Column, lifestyle_score: Column
) -> Column:
    """Build a one-sentence explanation from the first few ``reasons``, choosing the template by probability."""
    reason_count = F.size(reasons)
    first_two, first_three = (
        F.array_join(F.slice(reasons, 1, length), ", ") for length in (2, 3)
    )
    suffix = F.when(
        reason_count > 3,
        _build_sentence(" and ", (reason_count - 3).cast("string"), " other factors"),
    ).otherwise("")
    score_text = lifestyle_score.try_cast("decimal(20, 1)").cast("string")

    low_risk_message = first_match(
        [(reason_count > 0, _build_sentence("Low risk despite: ", first_two))],
        otherwise="All indicators are within normal limits",
    )
    moderate_risk_message = first_match(
        [(reason_count > 0, _build_sentence("Some risk factors: ", first_two))],
        otherwise="Moderate risk",
    )
    high_risk_message = first_match(
        [
            (
                reason_count >= 3,
                _build_sentence(
                    "High confidence due to many risk factors: ", first_three, suffix
                ),
            ),
            (reason_count > 0, _build_sentence("High confidence due to: ", first_two)),
        ],
        otherwise=_build_sentence("High confidence (Risk Score: ", score_text, ")"),
    )
    return bucketize(
        disease_prob,
        TONE_THRESHOLDS,
        (low_risk_message, moderate_risk_message, high_risk_message),
    )


def _build_sentence(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part) for part in parts))
