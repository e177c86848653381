"""Validate scoring requests and entry forms.

Each validator returns one row per distinct submission, with numeric inputs and the ``error_code`` and
``error_field`` of its first failed check. Submissions are deduplicated by ID after parsing, so raw text is
never shuffled. The functions also support streams, where previously seen IDs are kept in the state store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.choices import first_match, matching_names
from pulseframe.functions.clinical import bmi
from pulseframe.operators.duplicates import deduplicate
from pulseframe.operators.validation import (
    fill_defaults,
    is_accepted,
    passes_checks,
    with_first_failure,
)
from pulseframe.schema import INPUTS
from pulseframe.screening.rules import (
    API_CHECKS,
    BODY_IS_OBJECT,
    DEFAULT_INPUTS,
    FORM_CHECKS,
    PREDICTOR_CHECKS,
)
from pulseframe.sources.submissions import parse_bodies, parse_form_fields


def parse_requests(
    requests: DataFrame, keep: Sequence[str] = (), empty_is_missing: bool = True
) -> DataFrame:
    """Return deduplicated requests with ``is_object`` and unvalidated inputs (null if missing, NaN if unparseable).

    Other request log columns are read only if listed in ``keep``.
    """
    parsed_df = parse_bodies(
        requests.select("request_id", *keep, "body"), INPUTS, empty_is_missing
    )
    return deduplicate(parsed_df, ["request_id"], source=requests)


def check_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate requests against the scoring API rules, which require every input."""
    return with_first_failure(
        parse_requests(requests, keep), [BODY_IS_OBJECT, *API_CHECKS]
    )


def check_requests_with_defaults(requests: DataFrame) -> DataFrame:
    """Fill missing inputs with defaults, list them in ``defaulted`` and apply the more permissive predictor rules."""
    parsed_df = parse_requests(requests, empty_is_missing=False)
    flagged_df = parsed_df.withColumn(
        "defaulted", matching_names({name: F.isnull(name) for name in INPUTS})
    )
    return with_first_failure(
        fill_defaults(flagged_df, DEFAULT_INPUTS), [BODY_IS_OBJECT, *PREDICTOR_CHECKS]
    )


def _parse_forms(forms: DataFrame) -> DataFrame:
    parsed_df = parse_form_fields(forms.select("form_id", *INPUTS), INPUTS)
    return deduplicate(parsed_df, ["form_id"], source=forms).withColumn("bmi", bmi())


def check_forms(forms: DataFrame) -> DataFrame:
    """Validate entry forms against the form rules only."""
    return with_first_failure(_parse_forms(forms), FORM_CHECKS)


def check_forms_for_scoring(forms: DataFrame) -> DataFrame:
    """Apply the form rules, then the API rules. ``status`` records which stage, if any, rejected the form."""
    api_only_checks = [check for check in API_CHECKS if check not in FORM_CHECKS]
    validated_df = with_first_failure(
        _parse_forms(forms), [*FORM_CHECKS, *api_only_checks]
    )
    status_cases = [
        (is_accepted(), "scored"),
        (passes_checks(FORM_CHECKS), "rejected_by_api"),
    ]
    return validated_df.withColumn(
        "status", first_match(status_cases, otherwise="rejected_by_form")
    )
