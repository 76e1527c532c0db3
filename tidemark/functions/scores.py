"""Expressions over sentiment scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emotion classes and their classifier-score thresholds, first match wins:
# >= 0.9 Very Positive, >= 0.5 Positive, <= -0.9 Very Negative,
# <= -0.5 Negative, anything else (null included) Neutral.
VERY_POSITIVE, POSITIVE, NEUTRAL = "Very Positive", "Positive", "Neutral"
NEGATIVE, VERY_NEGATIVE = "Negative", "Very Negative"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; Spark sorts NaN above every number, which would mislabel it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def emotion_of(flair) -> Column:
    """One of five emotion classes from a signed classifier confidence."""
    x = nan_to_null(flair)
    return (
        F.when(x >= 0.9, F.lit(VERY_POSITIVE))
        .when(x >= 0.5, F.lit(POSITIVE))
        .when(x <= -0.9, F.lit(VERY_NEGATIVE))
        .when(x <= -0.5, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def signed_confidence(p_positive) -> Column:
    """Signed confidence from the probability of the positive class.

    ``p`` when the positive class wins (p >= 0.5), else ``-(1 - p)``, the
    confidence of the negative class with a minus sign. Its magnitude is always
    at least 0.5, which is what the emotion thresholds assume.
    """
    p = _col(p_positive)
    return F.when(p >= 0.5, p).otherwise(-(F.lit(1.0) - p))
