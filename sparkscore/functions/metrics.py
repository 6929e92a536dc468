"""Classification metrics over pre-aggregated rows, each representing ``pos`` positives and ``neg`` negatives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from sparkscore.functions.numeric import softplus

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
RATES = ("accuracy", "precision", "recall", "f1")

_RATE_FORMULAS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "risk_share": ("tp + fp", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def confusion_cells(predicted_positive: Column) -> dict[str, Column]:
    """Return a row's contribution to each cell of the confusion matrix."""
    pos, neg = col("pos"), col("neg")
    return {
        "tp": when(predicted_positive, pos).otherwise(0),
        "fp": when(predicted_positive, neg).otherwise(0),
        "fn": when(predicted_positive, 0).otherwise(pos),
        "tn": when(predicted_positive, 0).otherwise(neg),
    }


def confusion_counts(predicted_positive: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates."""
    return [
        F.sum(cell).alias(name)
        for name, cell in confusion_cells(predicted_positive).items()
    ]


def rates(*names: str) -> list[Column]:
    """Compute the named metrics (default ``RATES``) from the confusion counts. A zero denominator yields 0."""
    return [
        expr("coalesce(try_divide({}, {}), 0D)".format(*_RATE_FORMULAS[name])).alias(
            name
        )
        for name in names or RATES
    ]


def weighted_bce_loss(logit: Column, pos_weight: float) -> Column:
    """Compute per-row binary cross-entropy, weighting positives by ``pos_weight``."""
    return col("pos") * pos_weight * softplus(-logit) + col("neg") * softplus(logit)
