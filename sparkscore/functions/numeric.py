"""Null-preserving arithmetic that avoids overflow and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    try_divide,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and both infinities, preserving nulls."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def fill_null(value: Column | str, default: float | str | bool) -> Column:
    """Replace null with ``default``."""
    return coalesce(value, lit(default))


def clip(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clip a value to the non-null bounds. Preserves nulls, which ``least`` and ``greatest`` alone would fill."""
    if low is None and high is None:
        return value
    clipped = value if low is None else greatest(value, lit(low))
    clipped = clipped if high is None else least(clipped, lit(high))
    return when(isnotnull(value), clipped)


def log1p_positive(value: Column) -> Column:
    """Compute ``ln(1 + max(value, 0))``."""
    return log1p(clip(value, low=0.0))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability. Saturates at exactly 0 and 1."""
    return 1.0 / (1.0 + exp(-logit))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflowing for any finite input."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return fill_null(try_divide(numerator, denominator), 0.0)
