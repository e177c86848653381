"""Builders for complete sets of small test tables. All patients, requests and corrupted text are synthetic."""

import random
from datetime import timedelta

from pulseframe.schema import (
    ALL_FEATURES,
    BASIC_FEATURES,
    CODES,
    INPUTS,
    RECORD_COLUMNS,
    TABLE_SCHEMAS,
)
from tests.support import (
    FIXED_TIMESTAMP,
    BASE_INPUTS,
    make_request_body,
    form_rows,
    line_rows,
    make_record,
    request_rows,
    write_parquet,
)

NAN, INF = float("nan"), float("inf")
INT_EXTREMES = (-(2**31), 2**31 - 1)

# Boundary values, values just out of range, and impossible measurements.
EDGE_CASE_VALUES = {
    "age": (
        None,
        10949,
        10950,
        25550,
        25551,
        40 * 365,
        55 * 365,
        65 * 365,
        50,
        -1,
        *INT_EXTREMES,
    ),
    "height": (None, 0, 139, 140, 200, 201, *INT_EXTREMES),
    "weight": (None, NAN, INF, -INF, -0.0, 0.0, 39.99, 40.0, 150.0, 150.01),
    "ap_hi": (None, 79, 80, 200, 201, -120, *INT_EXTREMES),
    "ap_lo": (None, 0, 59, 60, 140, 141, *INT_EXTREMES),
    **dict.fromkeys((*CODES, "cardio"), (None, -1, 9)),
}
EDGE_CASE_NUMBERS = ("\t72 ", "072", "+72", "72.", ".72e2", "7.2E+1", "1.5")
EDGE_CASE_TEXTS = (
    *EDGE_CASE_NUMBERS,
    "",
    " ",
    "72,5",
    "72kg",
    "72d",
    "NaN",
    "Infinity",
    "７２",
)


def _make_patient(rng):
    ap_lo = rng.choice((60, 70, 79, 80, 80, 85, 90, 100, 120))
    return {
        "age": rng.randint(30 * 365, 70 * 365),
        "gender": rng.randint(1, 2),
        "height": rng.randint(150, 185),
        "weight": round(rng.gauss(75, 12), 1),
        "ap_hi": ap_lo + rng.choice((30, 40, 40, 50, 60)),
        "ap_lo": ap_lo,
        "cholesterol": rng.choice((1, 1, 2, 3)),
        "gluc": rng.choice((1, 1, 1, 2, 3)),
        "smoke": int(rng.random() < 0.2),
        "alco": int(rng.random() < 0.1),
        "active": int(rng.random() < 0.8),
        "cardio": int(rng.random() < (ap_lo - 45) / 90),
    }


def make_patients(count, seed=0):
    """Generate typical patient records whose disease label correlates with diastolic pressure."""
    rng = random.Random(seed)
    clinic_ids = (None, 1, 1, 2, 2**40)
    return [
        make_record(
            id=2**40 + 3 * i, clinic_id=rng.choice(clinic_ids), **_make_patient(rng)
        )
        for i in range(count)
    ]


def csv_line(row):
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in RECORD_COLUMNS
    )


def _to_inputs(row):
    return {
        name: round(row["age"] / 365, 1) if name == "age_years" else row[name]
        for name in INPUTS
    }


def make_saved_model(model_id, features):
    rng = random.Random(model_id)
    means = {
        **BASE_INPUTS,
        "age_years": 50,
        "ap_hi": 125,
        "ap_lo": 85,
        "weight": 75,
        "bmi": 26,
        "pulse_pressure": 45,
    }
    return {
        "model_id": model_id,
        "saved_at": FIXED_TIMESTAMP,
        "reg_param": 0.01,
        "elastic_net": 0.5,
        "features": list(features),
        "means": [means.get(name, 2) for name in features],
        "stds": [
            0 if name == "alco" else max(1, means.get(name, 2) / 6) for name in features
        ],
        "coefficients": [
            0 if name == "gender" else rng.uniform(-0.1, 0.5) for name in features
        ],
        "intercept": -0.4,
    }


def _make_score_row(score_id, model_id, cardio, disease_probability, clinic_id=None):
    return {
        "score_id": score_id,
        "model_id": model_id,
        "clinic_id": clinic_id,
        "scored_at": FIXED_TIMESTAMP + timedelta(hours=score_id % 50),
        "cardio": cardio,
        "probability": [1 - disease_probability, disease_probability],
    }


def _edge_case_patients(base_patients):
    overrides = [
        {name: value} for name, values in EDGE_CASE_VALUES.items() for value in values
    ]
    overrides += [
        dict.fromkeys(EDGE_CASE_VALUES),
        {"ap_hi": 100, "ap_lo": 100},
        {"ap_hi": 200, "ap_lo": 140},
        {},
        {},
    ]
    patients = base_patients + [
        {**base_patients[0], "id": i, **override}
        for i, override in enumerate(overrides)
    ]
    patients += patients[::7]
    return patients + [base_patients[1]] * (len(patients) // 2)


def _edge_case_csv_lines(patients):
    header = ",".join(RECORD_COLUMNS)
    first_line = csv_line(patients[0])
    edge_cases = [
        header,
        "",
        "  ",
        first_line[:20],
        first_line + ",",
        first_line.replace(",", ";"),
        first_line.replace(",", " , "),
    ]
    edge_cases += ['"' + first_line.replace(",", '","') + '"']
    edge_cases += [
        csv_line({**patients[2], "id": None}),
        csv_line({**patients[3], "id": patients[4]["id"]}),
    ]
    edge_cases += [csv_line(make_record(id=2**63)), csv_line(make_record(age=2**31))]
    edge_cases += [
        csv_line(make_record(weight=text))
        for text in (*EDGE_CASE_TEXTS, '"72,5"', '""')
    ]
    return line_rows([header, *map(csv_line, patients)]) + line_rows(
        edge_cases, "b.csv", first_id=10_000
    )


def _edge_case_inputs(base_patients):
    overrides = [
        {name: text}
        for name in ("weight", "gender")
        for text in (None, *EDGE_CASE_TEXTS)
    ]
    overrides += [{"age_years": age} for age in (-1, 0, 17, 18, 100, 101, 120, 121)]
    overrides += [
        {"height": 150, "weight": 150},
        {"height": 0},
        {"ap_lo": 110, "gluc": 4},
        {"smoke": "yes"},
    ]
    return [
        *map(_to_inputs, base_patients[:120]),
        *({**BASE_INPUTS, **override} for override in overrides),
    ]


def _edge_case_requests(submissions, rng):
    valid_body = make_request_body()
    bodies = [make_request_body(**inputs) for inputs in submissions]
    bodies += [
        make_request_body(weight=value) for value in (..., True, [70], {"weight": 70})
    ]
    bodies += [
        None,
        "",
        "{}",
        "[]",
        "null",
        "7",
        valid_body[:-5],
        valid_body + "x",
        f"[{valid_body}]",
        valid_body[:-1] + ',"weight":999}',
    ]
    send_times = [
        None,
        *(
            FIXED_TIMESTAMP - timedelta(minutes=minutes)
            for minutes in range(0, 135, 15)
        ),
    ]
    return [
        {
            **row,
            "clinic_id": rng.choice((None, 1, 2)),
            "sent_at": rng.choice(send_times),
        }
        for row in request_rows(bodies)
    ]


def _edge_case_scores(rng):
    tied_scores = (0.0, 0.3, 0.5, 0.5 + 1e-12, 0.6, 0.8, 1.0)
    probabilities = [
        rng.choice((rng.random(), rng.choice(tied_scores))) for _ in range(400)
    ]
    scores = [
        _make_score_row(
            i,
            rng.choice((1, 2)),
            rng.choice((0, 1, None, 9)),
            probability,
            clinic_id=i % 9 or None,
        )
        for i, probability in enumerate(probabilities)
    ]
    return scores + [
        _make_score_row(400, 3, 1, 0.7),
        _make_score_row(401, 4, 0, 0.7),
        _make_score_row(402, 5, None, 0.7),
    ]


def build_edge_case_tables():
    """Build tables with typical rows, boundary values, nulls, malformed text and a hot key (a third of patient rows)."""
    rng = random.Random(1)
    base_patients = make_patients(300)
    patients = _edge_case_patients(base_patients)
    submissions = _edge_case_inputs(base_patients)
    requests = _edge_case_requests(submissions, rng)
    forms = form_rows(submissions)
    return {
        "patients": patients,
        "patient_lines": _edge_case_csv_lines(patients),
        "api_requests": requests + requests[::3],
        "intake_forms": forms + forms[::3],
        "saved_models": [
            make_saved_model(9, BASIC_FEATURES),
            make_saved_model(2, BASIC_FEATURES),
            make_saved_model(5, ALL_FEATURES),
        ],
        "holdout_scores": _edge_case_scores(rng),
    }


def build_constant_tables():
    """Build tables with one patient duplicated across many IDs, a single class and a single model."""
    patients = [make_record(id=i, age=18251, weight=70.1) for i in range(23)]
    return {
        "patients": patients,
        "patient_lines": line_rows([csv_line(patients[0])]),
        "api_requests": request_rows([make_request_body()]),
        "intake_forms": form_rows([BASE_INPUTS]),
        "saved_models": [make_saved_model(1, ALL_FEATURES)],
        "holdout_scores": [_make_score_row(i, 1, 0, 0.5) for i in range(3)],
    }


def empty():
    """Return a dataset that is empty except for one saved model."""
    return {"saved_models": [make_saved_model(1, ALL_FEATURES)]}


def write(data_dir, tables):
    for table in TABLE_SCHEMAS:
        write_parquet(data_dir, table, tables.get(table, []))
    return str(data_dir)
