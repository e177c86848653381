"""Input validation rule sets for training, the scoring API, the predictor and the intake form.

All limits are inclusive. The order of checks in a rule set determines which failure is reported.
"""

from collections.abc import Iterator, Mapping

from pulseframe.operators.validation import Check, one_of, present, readable, within
from pulseframe.schema import INPUTS, MEASURES

Limits = Mapping[str, tuple[float, float]]

# Valid ranges for the five measures in years, cm, kg and mmHg.
TRAINING_LIMITS = {
    "age_years": (30, 70),
    "height": (140, 200),
    "weight": (40, 150),
    "ap_hi": (80, 200),
    "ap_lo": (60, 140),
}
API_LIMITS = {
    "age_years": (18, 100),
    "height": (100, 250),
    "weight": (30, 200),
    "ap_hi": (80, 250),
    "ap_lo": (40, 150),
}
PREDICTOR_LIMITS = {
    "age_years": (0, 120),
    "height": (50, 300),
    "weight": (20, 300),
    "ap_hi": (50, 300),
    "ap_lo": (30, 200),
}
FORM_LIMITS = {**API_LIMITS, "age_years": (0, 100)}
FORM_BMI_LIMITS = (10, 60)

# Allowed values for each coded input.
KNOWN_CODES = {
    "gender": (1, 2),
    "cholesterol": (1, 2, 3),
    "gluc": (1, 2, 3),
    "smoke": (0, 1),
    "alco": (0, 1),
    "active": (0, 1),
}

# Default values that the predictor uses for missing inputs.
DEFAULT_INPUTS = {
    "age_years": 50,
    "gender": 1,
    "height": 165,
    "weight": 70,
    "ap_hi": 120,
    "ap_lo": 80,
    "cholesterol": 1,
    "gluc": 1,
    "smoke": 0,
    "alco": 0,
    "active": 1,
}

BODY_IS_OBJECT = Check("body", None, "is_object")
PRESSURE_ORDER = Check("pressure_order", "ap_lo", "ap_hi > ap_lo")


def _range_checks(limits: Limits) -> list[Check]:
    return [within(name, limits[name]) for name in MEASURES]


def _per_field_checks(limits: Limits) -> Iterator[Check]:
    for name in INPUTS:
        yield readable(name)
        yield (
            within(name, limits[name])
            if name in limits
            else one_of(name, KNOWN_CODES[name])
        )
        if name == PRESSURE_ORDER.field:
            yield PRESSURE_ORDER


TRAINING_CHECKS = (*_range_checks(TRAINING_LIMITS), PRESSURE_ORDER)
CODE_CHECKS = tuple(one_of(name, values) for name, values in KNOWN_CODES.items())
API_CHECKS = (*map(present, INPUTS), *_per_field_checks(API_LIMITS))
PREDICTOR_CHECKS = tuple(_per_field_checks(PREDICTOR_LIMITS))
FORM_CHECKS = (
    *map(present, INPUTS),
    *map(readable, MEASURES),
    *_range_checks(FORM_LIMITS),
    PRESSURE_ORDER,
    Check("bmi", "weight", within("bmi", FORM_BMI_LIMITS).condition),
)


def _violation_predicates() -> Iterator[tuple[str, str]]:
    for name, (low, high) in TRAINING_LIMITS.items():
        rule_prefix = name.removesuffix("_years")
        yield f"{rule_prefix}_low", f"{name} < {low}"
        yield f"{rule_prefix}_high", f"{name} > {high} AND NOT isnan({name})"
    yield PRESSURE_ORDER.code, f"NOT ({PRESSURE_ORDER.condition})"


# SQL predicates for training rule violations, keyed by name. Null and NaN values do not count as violations.
VIOLATIONS = dict(_violation_predicates())
