"""Query tests with hand-computed results for small synthetic tables of boundary and out-of-range values."""

import math
from datetime import timedelta

import numpy as np
import pytest

from pulseframe.plans.catalog import QUERIES
from pulseframe.schema import BASIC_FEATURES
from tests.brute_force import gaussian_density
from tests.made_up_tables import make_saved_model, write
from tests.support import FIXED_TIMESTAMP, make_request_body, make_record, request_rows

BOUNDARY_RECORDS = [
    *[make_record(id=1, age=10950)] * 2,
    make_record(id=2, age=25550),
    *[make_record(id=3, age=25551, clinic_id=None)] * 2,
    make_record(id=4, age=10949, height=139),
    make_record(id=5, weight=math.nan, ap_lo=110),
    make_record(id=6, age=10950, clinic_id=None),
    make_record(id=7, gluc=None, cardio=1),
    make_record(
        id=8, height=200, weight=150.0, ap_hi=200, ap_lo=140, smoke=9, cardio=1
    ),
    make_record(id=9, height=None),
    make_record(id=10, height=140, weight=40.0, ap_hi=80, ap_lo=60, cardio=None),
    make_record(id=11, height=201, weight=150.01, ap_hi=201, ap_lo=141),
    make_record(id=12, weight=39.99, ap_hi=79, ap_lo=59),
]

# The only outlier is the 100 kg weight, which exceeds the upper IQR fence of 66 kg.
FIVE_PATIENTS = [
    make_record(id=1, age=39 * 365, weight=60.0, ap_hi=119, ap_lo=79),
    make_record(id=2, age=40 * 365, weight=61.0, ap_hi=120, ap_lo=79),
    make_record(id=3, age=54 * 365, weight=62.0, ap_hi=130, ap_lo=79),
    make_record(id=4, age=55 * 365, weight=63.0, ap_hi=140, ap_lo=89, cardio=1),
    make_record(id=5, age=65 * 365, weight=100.0, ap_hi=140, ap_lo=90, cardio=1),
]


def make_weight_only_model(model_id, odds_ratio_per_kg):
    """Build a saved model that depends only on weight and predicts a probability of 0.5 at 61 kg."""
    coefficients = [
        math.log(odds_ratio_per_kg) * (name == "weight") for name in BASIC_FEATURES
    ]
    params = {
        "means": [61.0] * 13,
        "stds": [1.0] * 13,
        "coefficients": coefficients,
        "intercept": 0.0,
    }
    return {**make_saved_model(model_id, BASIC_FEATURES), **params}


@pytest.fixture(scope="module")
def limits(tmp_path_factory):
    requests = request_rows(
        [
            make_request_body(),
            "{",
            make_request_body(age_years=17.99),
            make_request_body(age_years=100.01),
            make_request_body(age_years=18),
            "[]",
        ]
    )
    requests = [{**row, "clinic_id": 7} for row in requests[:5]] * 2 + requests[5:]
    midnight = FIXED_TIMESTAMP + timedelta(hours=12)
    microsecond = timedelta(microseconds=1)
    cases = [
        (0.29, None, FIXED_TIMESTAMP),
        (0.3, 0, FIXED_TIMESTAMP),
        (0.5, 1, midnight - microsecond),
        (0.6, 0, midnight),
        (0.8, 1, midnight),
    ]
    scores = [
        {
            "score_id": score_id,
            "model_id": 1,
            "scored_at": scored_at,
            "cardio": label,
            "probability": [1 - p, p],
        }
        for score_id, (p, label, scored_at) in enumerate(cases)
    ]
    tables = {
        "patients": BOUNDARY_RECORDS,
        "api_requests": requests,
        "holdout_scores": scores,
    }
    return write(tmp_path_factory.mktemp("limits"), tables)


@pytest.fixture(scope="module")
def five(tmp_path_factory):
    tables = {
        "patients": FIVE_PATIENTS + FIVE_PATIENTS[:1],
        "saved_models": [
            make_weight_only_model(1, 100),
            make_weight_only_model(2, 1),
            make_weight_only_model(3, 3),
        ],
        "api_requests": request_rows(
            make_request_body(weight=weight) for weight in (59, 60, 101, 101, 201)
        ),
    }
    return write(tmp_path_factory.mktemp("five"), tables)


# Query name -> (filter condition, space-separated select expressions, expected rows).
BOUNDARY_CASES = {
    "clean_patients": (
        "true",
        "id age_years",
        [(1, 30), (2, 70), (6, 30), (7, 35), (8, 35), (10, 35)],
    ),
    "preview_patients": ("id > 7", "id row_no bmi", [(8, 5, 37.5), (10, 6, 40 / 1.96)]),
    "implausible_patients": (
        "true",
        "id array_join(broken_rules,'+') array_join(missing_fields,'+') copies",
        [
            (3, "age_high", "", 2),
            (4, "age_low+height_low", "", 1),
            (5, "pressure_order", "weight", 1),
            (9, "", "height", 1),
            (11, "height_high+weight_high+ap_hi_high+ap_lo_high", "", 1),
            (12, "weight_low+ap_hi_low+ap_lo_low", "", 1),
        ],
    ),
    "rule_violation_counts": (
        "violations != 1",
        "*",
        [("age_high", 2, 200 / 14), ("total", 12, 1200 / 14)],
    ),
    "stream_rule_violations": (
        "rule_name LIKE 'age%'",
        "*",
        [(None, "age_high", 2, 3, 200 / 3), (7, "age_low", 1, 11, 100 / 11)],
    ),
    "missing_value_counts": (
        "missing_count > 0",
        "stage column_name null_count nan_count percent",
        [
            ("plausible", "cardio", 1, 0, 100 / 7),
            ("plausible", "gluc", 1, 0, 100 / 7),
            *(("raw", name, 1, 0, 100 / 14) for name in ("cardio", "gluc", "height")),
            ("raw", "weight", 0, 1, 100 / 14),
        ],
    ),
    "most_frequent_values": (
        "column_name = 'age'",
        "place column_value row_count percent*14",
        [
            (1, 12775, 7, 700),
            (2, 10950, 3, 300),
            (3, 25551, 2, 200),
            (4, 10949, 1, 100),
            (5, 25550, 1, 100),
        ],
    ),
    "rule_set_agreement": (
        "true",
        "training_ok api_ok predictor_ok form_ok row_count",
        [
            (False, False, False, False, 2),
            (False, False, True, False, 1),
            (False, True, True, True, 3),
            (True, False, False, False, 1),
            (True, False, False, True, 1),
            (True, True, True, True, 4),
        ],
    ),
    "duplicate_report": (
        "true",
        "*",
        [("with_id", 7, 6, 1, 1, 2), ("without_id", 7, 5, 2, 1, 3)],
    ),
    "distinct_measurements": (
        "true",
        "id id_count",
        [(1, 2), (2, 1), (7, 1), (8, 1), (10, 1)],
    ),
    "stage_funnel": (
        "true",
        "stage_no row_count removed",
        [(1, 14, 0), (2, 7, 7), (3, 6, 1), (4, 6, 0), (5, 5, 1)],
    ),
    "retention_by_clinic": (
        "true",
        "*",
        [(None, 3, 2, 0, 1, 100 / 3), (7, 11, 5, 1, 5, 500 / 11)],
    ),
    "code_counts_by_class": (
        "column_name IN ('gluc', 'smoke')",
        "*",
        [
            ("gluc", 1, 0, 3),
            ("gluc", 1, 1, 1),
            ("smoke", 0, 0, 3),
            ("smoke", 0, 1, 1),
            ("smoke", 9, 1, 1),
        ],
    ),
    "request_rejections_by_clinic": (
        "true",
        "*",
        [
            (None, "body", None, 1, 1, 100),
            (7, "body", None, 1, 5, 20),
            (7, "range", "age_years", 2, 5, 40),
        ],
    ),
    "risk_level_outcomes": (
        "true",
        "mean_probability risk_level percent labelled disease_rate",
        [
            (0.29, "low", 20, 0, None),
            (0.4, "medium", 40, 2, 0.5),
            (0.6, "high", 20, 1, 0),
            (0.8, "very_high", 20, 1, 1),
        ],
    ),
    "stream_daily_confusion": (
        "true",
        "string(score_date) tn fp fn tp unlabelled accuracy",
        [("2025-02-01", 1, 0, 1, 0, 1, 0.5), ("2025-02-02", 0, 1, 0, 1, 0, 0.5)],
    ),
}
FIVE_PATIENT_CASES = {
    "capping_comparison": (
        "measure = 'weight'",
        "stage q1 q3 max_value whisker_low whisker_high fliers clipped",
        [("after", 61, 63, 66, 60, 66, 0, 1), ("before", 61, 63, 100, 60, 63, 1, 0)],
    ),
    # The weights deviate from their mean by -9.2, -8.2, -7.2, -6.2 and 30.8 kg.
    "distribution_shape": (
        "measure IN ('height', 'weight')",
        "skewness kurtosis skew_type kurtosis_type skew_severity kurtosis_severity needs_transform",
        [
            (None,) * 7,
            (
                5455.296 / 238.16**1.5,
                183153.6032 / 238.16**2 - 3,
                "right_skewed",
                "mesokurtic",
                "high",
                "low",
                True,
            ),
        ],
    ),
    "pair_density": (
        "y_measure = 'weight'",
        "cardio x_bin x_low y_bin y_low*3 row_count",
        [
            (0, 15, 170, 0, 180, 2),
            (0, 15, 170, 1, 184, 1),
            (1, 15, 170, 2, 188, 1),
            (1, 15, 170, 29, 296, 1),
        ],
    ),
    "category_crosstab": (
        "true",
        "*",
        [
            ("age_group", "elderly", 0, 1),
            ("age_group", "middle_aged", 2, 0),
            ("age_group", "senior", 0, 1),
            ("age_group", "young", 1, 0),
            ("bmi_category", "normal", 3, 2),
            ("bp_category", "elevated", 1, 0),
            ("bp_category", "normal", 1, 0),
            ("bp_category", "stage_1", 1, 1),
            ("bp_category", "stage_2", 0, 1),
        ],
    ),
    "pressure_codes_by_class": (
        "true",
        "*",
        [(0, 0, 1), (1, 0, 1), (2, 0, 1), (2, 1, 1), (3, 1, 1)],
    ),
    "box_fliers": ("true", "measure value row_count", [("weight", 100, 1)]),
    "risk_factor_prevalence": (
        "true",
        "*",
        [
            ("advanced_age", 1, 20, 1, 1),
            ("middle_age", 2, 40, 1, 0.5),
            ("none", 2, 40, 0, 0),
            ("obese", 1, 20, 1, 1),
            ("pressure_stage_1", 1, 20, 0, 0),
            ("pressure_stage_2", 2, 40, 2, 1),
        ],
    ),
    # Training encodes age groups as 3, 0, 0, 2, 1 and BP categories as 2, 1, 0, 0, 3; serving encodes both as 0, 1, 2, 2, 3.
    "encoding_mismatch_audit": (
        "feature IN ('age_group_idx', 'ap_hi', 'bp_category_idx', 'weight')",
        "feature differing mean_training mean_serving max_abs_difference",
        [
            ("age_group_idx", 4, 1.2, 1.6, 3),
            ("ap_hi", 0, 129.8, 129.8, 0),
            ("bp_category_idx", 3, 1.2, 1.6, 2),
            ("weight", 1, 62.4, 69.2, 34),
        ],
    ),
    "model_change_impact": (
        "old_level = 'medium' AND mean_old = 0.5",
        "mean_new new_level row_count class_changes",
        [
            (0.25, "low", 1, 0),
            (0.5, "medium", 1, 0),
            (0.75, "high", 1, 1),
            (0.95, "very_high", 2, 2),
        ],
    ),
    "request_drift_report": (
        "feature IN ('height', 'weight')",
        "*",
        [("height", 5, 4, 170, 170, 0, 0, 0), ("weight", 5, 4, 69.2, 80.25, 1, 2, 0.5)],
    ),
}


@pytest.mark.parametrize("name", [*BOUNDARY_CASES, *FIVE_PATIENT_CASES])
def test_query_matches_hand_computed_rows(spark, limits, five, name):
    condition, columns, expected = (BOUNDARY_CASES | FIVE_PATIENT_CASES)[name]
    result_df = QUERIES[name](spark, limits if name in BOUNDARY_CASES else five).where(
        condition
    )
    rows = (
        result_df.selectExpr(*columns.split())
        .orderBy(*range(1, len(expected[0]) + 1))
        .collect()
    )
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


def test_preview_returns_ten_lowest_ids(spark, tmp_path):
    data_dir = write(
        tmp_path, {"patients": [make_record(id=-i) for i in range(12)] * 2}
    )
    preview = (
        QUERIES["preview_patients"](spark, data_dir).select("row_no", "id").collect()
    )
    assert sorted(preview) == [(row_no, row_no - 12) for row_no in range(1, 11)]


def test_violin_curve_extends_two_bandwidths_beyond_clipped_values(spark, five):
    curve = (
        QUERIES["violin_curves"](spark, five)
        .where("measure IN ('height', 'weight') AND cardio = 1")
        .toPandas()
    )
    curve = curve.sort_values("point_no")
    bandwidth = 3 / math.sqrt(2) * 2**-0.2
    assert curve.x.to_numpy() == pytest.approx(
        np.linspace(63 - 2 * bandwidth, 66 + 2 * bandwidth, 100)
    )
    assert curve.density.to_numpy() == pytest.approx(
        gaussian_density(np.array([63, 66]), curve.x)
    )
    assert set(zip(curve.q1, curve["median"], curve.q3)) == {(63.75, 64.5, 65.25)}
