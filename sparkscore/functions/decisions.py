"""Expressions that derive decisions, risk bands and reporting aggregates from a probability of default."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

DEFAULT_THRESHOLD = 0.5
OPERATING_THRESHOLD = 0.7827

# Inclusive lower bounds of the medium and high risk bands.
MEDIUM_RISK, HIGH_RISK = 0.33, 0.66

# Reporting bins are (low, high] intervals, so a probability of exactly 0 falls in no bin.
PROBABILITY_BINS = tuple(pairwise((0.0, 0.2, 0.4, 0.6, 0.8, 1.0)))


def is_probability(score_col: str) -> Column:
    """Check whether a stored score is in [0, 1]. False for NaN."""
    return col(score_col).between(0.0, 1.0)


def decide(probability_col: str, threshold: Column | float) -> Column:
    """Return 1 if the probability is at or above the threshold, and 0 if it is below."""
    return (col(probability_col) >= threshold).cast("int")


def decision_label(prediction_col: str) -> Column:
    """Map a prediction to ``risk`` or ``no_risk``, preserving nulls."""
    return when(col(prediction_col) == 1, "risk").when(
        col(prediction_col) == 0, "no_risk"
    )


def risk_band(probability_col: str) -> Column:
    """Map a probability to ``low``, ``medium`` or ``high``, preserving nulls."""
    value = col(probability_col)
    return (
        when(value < MEDIUM_RISK, "low")
        .when(value < HIGH_RISK, "medium")
        .when(value >= HIGH_RISK, "high")
    )


def decision_counts(prediction_col: str = "prediction") -> list[Column]:
    """Return the ``n_total``, ``n_risk`` and ``n_no_risk`` aggregates over non-null predictions."""
    return [
        count(prediction_col).alias("n_total"),
        count_if(col(prediction_col) == 1).alias("n_risk"),
        count_if(col(prediction_col) == 0).alias("n_no_risk"),
    ]


def bin_counts(probability_col: str) -> list[Column]:
    """Return the aggregates ``bin_1`` to ``bin_5``, which count the rows in each probability bin."""
    value = col(probability_col)
    return [
        count_if((value > low) & (value <= high)).alias(f"bin_{bin_no}")
        for bin_no, (low, high) in enumerate(PROBABILITY_BINS, 1)
    ]
