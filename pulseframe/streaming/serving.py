"""Score requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulseframe.operators.reshape import union_all
from pulseframe.screening.models import RiskModel
from pulseframe.screening.scoring import (
    PREDICTION_COLUMNS,
    OutputLayout,
    score,
    with_explanation,
)
from pulseframe.screening.submissions import check_requests
from pulseframe.streaming import runtime

RESPONSE_LAYOUT = OutputLayout(["request_id"], [*PREDICTION_COLUMNS, "explanation"])


def serve(
    requests: DataFrame, model: RiskModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write each request exactly once to ``scored`` or ``rejected``, even if it arrives late or is duplicated.

    The state store holds only the ids of processed requests.
    """
    responses = with_explanation(score(check_requests(requests), model))
    return runtime.start_append_stream(
        RESPONSE_LAYOUT.select(responses), output, RESPONSE_LAYOUT.divide, interval
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of the scored and rejected requests written so far, filling missing columns with nulls."""
    tables = (
        runtime.read_appended(spark, f"{output}/{name}")
        for name in ("scored", "rejected")
    )
    return RESPONSE_LAYOUT.select(union_all(tables))
