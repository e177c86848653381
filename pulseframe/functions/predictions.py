"""Derive the predicted class, label, confidence and risk level from a disease probability. Nulls propagate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseframe.functions.choices import bucketize

DECISION_THRESHOLD = 0.5

# Probabilities at which the next risk level starts.
RISK_THRESHOLDS = (0.3, 0.6, 0.8)
RISK_LEVELS = ("low", "medium", "high", "very_high")


def logged_probability(label: int = 1) -> Column:
    """Extract the probability of ``label`` (disease by default) from the logged ``probability`` array."""
    return F.col("probability")[label]


def prediction(disease_prob: Column) -> Column:
    """Return 1 if the probability exceeds the decision threshold, otherwise 0."""
    return (disease_prob > DECISION_THRESHOLD).cast("int")


def risk_level(disease_prob: Column) -> Column:
    """Return the risk level label for a disease probability."""
    return bucketize(disease_prob, RISK_THRESHOLDS, RISK_LEVELS)


def prediction_summary(
    no_disease_prob: Column, disease_prob: Column
) -> dict[str, Column]:
    """Build the ``prediction``, ``prediction_label``, ``confidence`` (in percent) and ``risk_level`` columns."""
    predicted_class = prediction(disease_prob)
    return {
        "prediction": predicted_class,
        "prediction_label": F.when(predicted_class == 1, "disease").when(
            predicted_class == 0, "no_disease"
        ),
        "confidence": F.greatest(no_disease_prob, disease_prob) * 100,
        "risk_level": risk_level(disease_prob),
    }
