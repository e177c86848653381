"""Schemas and column names for the screening tables and their derived columns."""

LABEL = "cardio"

# Examination record schema, in the column order of the source CSV files.
RECORD_TYPES = {
    "id": "bigint",
    "age": "int",
    "gender": "int",
    "height": "int",
    "weight": "double",
    "ap_hi": "int",
    "ap_lo": "int",
    "cholesterol": "int",
    "gluc": "int",
    "smoke": "int",
    "alco": "int",
    "active": "int",
    "cardio": "int",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RECORDED_VALUES = tuple(name for name in RECORD_COLUMNS if name != "id")
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

COLUMN_DESCRIPTIONS = {
    "id": "Identifier of the examination record",
    "age": "Age in days",
    "gender": "1 female, 2 male",
    "height": "Height in cm",
    "weight": "Weight in kg",
    "ap_hi": "Systolic pressure in mmHg",
    "ap_lo": "Diastolic pressure in mmHg",
    "cholesterol": "Cholesterol: 1 normal, 2 above normal, 3 very high",
    "gluc": "Glucose: 1 normal, 2 above normal, 3 very high",
    "smoke": "Smokes: 0 no, 1 yes",
    "alco": "Drinks alcohol: 0 no, 1 yes",
    "active": "Physically active: 0 no, 1 yes",
    "cardio": "Cardiovascular disease: 0 no, 1 yes",
    "clinic_id": "Site that sent the record",
}

# Model input columns, in validation and feature assembly order.
INPUTS = (
    "age_years",
    "gender",
    "height",
    "weight",
    "ap_hi",
    "ap_lo",
    "cholesterol",
    "gluc",
    "smoke",
    "alco",
    "active",
)
MEASURES = ("age_years", "height", "weight", "ap_hi", "ap_lo")
RECORDED_MEASURES = ("age", "height", "weight", "ap_hi", "ap_lo")
CODES = tuple(name for name in INPUTS if name not in MEASURES)
DERIVED_MEASURES = ("bmi", "pulse_pressure")
CATEGORIES = ("bp_category", "age_group", "bmi_category")
CATEGORY_INDEXES = tuple(f"{name}_idx" for name in CATEGORIES)
BASIC_FEATURES = (*INPUTS, *DERIVED_MEASURES)
ALL_FEATURES = (*BASIC_FEATURES, *CATEGORY_INDEXES, "risk_score")

# Output columns of each preprocessing stage, ending with the training table.
CLEAN_COLUMNS = (*RECORD_COLUMNS, "age_years")
ENGINEERED_COLUMNS = (*CLEAN_COLUMNS, *DERIVED_MEASURES, *CATEGORIES, "risk_score")
PROCESSED_COLUMNS = (
    *ENGINEERED_COLUMNS,
    *CATEGORY_INDEXES,
    "features",
    "scaled_features",
)

# Source and timestamp metadata columns that the batch jobs do not require.
OPTIONAL_COLUMNS = {
    "clinic_id",
    "delivered_at",
    "sent_at",
    "received_at",
    "submitted_at",
    "saved_at",
    "scored_at",
}

TABLE_SCHEMAS = {
    "patients": f"{RECORD_SCHEMA}, clinic_id bigint",
    "patient_lines": "line_id bigint, file_name string, line_no int, delivered_at timestamp, line_text string",
    "api_requests": "request_id bigint, clinic_id bigint, sent_at timestamp, received_at timestamp, body string",
    "intake_forms": "form_id bigint, clinic_id bigint, submitted_at timestamp, "
    + ", ".join(f"{name} string" for name in INPUTS),
    "saved_models": "model_id bigint, saved_at timestamp, reg_param double, elastic_net double, "
    "features array<string>, means array<double>, stds array<double>, coefficients array<double>, intercept double",
    "holdout_scores": "score_id bigint, model_id bigint, clinic_id bigint, scored_at timestamp, cardio int, "
    "probability array<double>",
}
