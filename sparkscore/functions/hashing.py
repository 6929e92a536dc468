"""Deterministic sampling from a seeded hash of the row key, unaffected by partitioning or task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5


def seeded_digest(key_col: str, seed: int | str) -> Column:
    """Return the lowercase hex MD5 digest of ``<key>:<seed>``."""
    return md5(concat(col(key_col).cast("string"), lit(f":{seed}")))


def seeded_bernoulli(key_col: str, seed: int | str, probability: float) -> Column:
    """Return true for about ``probability`` of the keys: those that hash into that lowest fraction of the range."""
    if not 0 < probability < 1:
        raise ValueError(f"the probability must lie between 0 and 1, not {probability}")
    return seeded_digest(key_col, seed) < f"{int(probability * 16**12):012x}"
