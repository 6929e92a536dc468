"""Deduplication and upserts for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the last row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), struct(*order_by)).alias("last"))
        .select(*keys, "last.*")
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert or fully replace rows by key. Keys must be unique in both inputs.

    Adds an ``outcome`` column of ``inserted``, ``updated`` or ``unchanged``, using null-safe comparison of the values.
    """
    values = struct(*[name for name in target_df.columns if name not in keys])
    old_df = target_df.select(*keys, values.alias("old"))
    new_df = source_df.select(*keys, values.alias("new"))
    joined_df = old_df.join(new_df, list(keys), "full")
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    merged_df = joined_df.select(
        *keys, coalesce(new, old).alias("row"), outcome.alias("outcome")
    )
    return merged_df.select(*keys, "row.*", "outcome")
