"""The scoring service's rules for request preprocessing, form validation and model output handling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, rint, when

from sparkscore.functions.numeric import finite_or_null, fill_null, sigmoid
from sparkscore.functions.times import SECOND, truncate
from sparkscore.model.scorer import Scorer
from sparkscore.operators.cleaning import encode_sex
from sparkscore.operators.joins import LookupTable
from sparkscore.runtime import checkpoint
from sparkscore.schema import FEATURES, MEASURES


class FormLimit(NamedTuple):
    """Inclusive bounds for a form field; ``whole`` requires an integer value."""

    low: float
    high: float
    whole: bool


FORM_LIMITS = {
    "util": FormLimit(0, 1, whole=False),
    "age": FormLimit(18, 85, whole=True),
    "late_30_59": FormLimit(0, math.inf, whole=True),
    "debt_ratio": FormLimit(0, 2.5, whole=False),
    "income": FormLimit(0, math.inf, whole=False),
    "open_lines": FormLimit(0, 40, whole=True),
    "late_90": FormLimit(0, math.inf, whole=True),
    "real_estate": FormLimit(0, 10, whole=True),
    "late_60_89": FormLimit(0, math.inf, whole=True),
    "dependents": FormLimit(0, 10, whole=True),
}
FORM_SEXES = ("male", "female")


def with_features(requests: DataFrame) -> DataFrame:
    """Replace non-finite measures with null and add ``sex_num``."""
    finite_measures = {name: finite_or_null(col(name)) for name in MEASURES}
    return requests.withColumns(
        {**finite_measures, "sex_num": encode_sex(col("sex")).cast("double")}
    )


def first_invalid_field() -> Column:
    """Return the name of the first field in a ``with_features`` row that fails form validation, or null if all pass."""
    checks = {}
    for name, limit in FORM_LIMITS.items():
        value = col(name)
        in_range = value.between(limit.low, limit.high)
        checks[name] = in_range & (value == rint(value)) if limit.whole else in_range
    checks["sex"] = col("sex").isin(*FORM_SEXES)
    return coalesce(
        *[when(~fill_null(is_valid, False), name) for name, is_valid in checks.items()]
    )


def score_by_call(
    df: DataFrame, scorer: Scorer, call: str, row_key: str, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Score like ``Scorer.score``, but interpret the network's ``raw_output`` with the service's heuristic.

    A call's outputs are treated as probabilities if all are in [0, 1], and otherwise as logits
    (``sigmoid_applied``). Only calls treated as probabilities, which are rare, are joined back to the rows.
    """
    outputs = checkpoint(df.select(*keep, scorer.logit().alias("raw_output")))
    is_logit = fill_null("sigmoid_applied", True)
    raw = col("raw_output")
    calls = outputs.groupBy(call).agg(
        bool_or(~raw.between(0, 1)).alias("sigmoid_applied")
    )
    flagged = LookupTable(calls.filter("NOT sigmoid_applied"), [call]).join_to(
        outputs, "left", salt_by=row_key
    )
    score_cols = {
        "sigmoid_applied": is_logit,
        "prob_default": when(is_logit, sigmoid(raw)).otherwise(raw),
    }
    return scorer.decide(flagged.withColumns(score_cols))


def as_log_entries(scored: DataFrame, logged_at: Column | str) -> DataFrame:
    """Format scored rows for the inference log.

    Missing features are filled with 0, as in scoring, and ``logged_at`` is truncated to seconds.
    """
    return scored.fillna(0.0, FEATURES).withColumn(
        "logged_at", truncate(logged_at, SECOND)
    )
