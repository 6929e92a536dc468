"""Broadcast and salted joins between a lookup table with unique keys and a large, possibly skewed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from sparkscore.functions.numeric import fill_null
from sparkscore.runtime import checkpoint, shuffle_partitions

BROADCAST_BYTES_KEY = "spark.sparkscore.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Per-row hash table overhead, excluding the row's values.
ROW_OVERHEAD_BYTES = 32


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the session's ``spark.sparkscore.broadcastBytes`` threshold."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


class LookupTable:
    """A table with one row per join key, checkpointed and sized in a single pass, for joining to large tables."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        observation = Observation()
        row_bytes = octet_length(to_json(struct(*df.columns))) + ROW_OVERHEAD_BYTES
        self._table = checkpoint(
            df.observe(observation, F.sum(row_bytes).alias("bytes"))
        )
        self._keys = list(keys)
        self._n_bytes = observation.get["bytes"] or 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self._n_bytes == 0

    def join_to(self, df: DataFrame, how: str, *, salt_by: str) -> DataFrame:
        """Join to ``df`` (inner, left, left_semi or left_anti) by broadcast if small enough, else ``salted_join``."""
        if fits_broadcast(df.sparkSession, self._n_bytes):
            return df.join(broadcast(self._table), self._keys, how)
        return salted_join(df, self._table, self._keys, how, salt_by=salt_by)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], key_shares: DataFrame | None = None
) -> DataFrame:
    """Return keys with more rows than an average shuffle task, and the tasks each needs (``tasks_filled``).

    There are fewer hot keys than tasks, so the result can always be broadcast. Pass ``key_shares`` (the keys and
    their ``share`` of the rows) to skip counting.
    """
    if key_shares is None:
        key_shares = df.groupBy(*keys).agg(
            (count("*") / max(df.count(), 1)).alias("share")
        )
    tasks_filled = ceil(col("share") * shuffle_partitions(df.sparkSession))
    return key_shares.select(*keys, tasks_filled.alias("tasks_filled")).filter(
        "tasks_filled > 1"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    salt_by: str,
    key_shares: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key by a hash of ``salt_by`` to spread it over as many tasks as it needs."""
    hot_keys_df = broadcast(find_hot_keys(df, keys, key_shares))
    n_salts = fill_null("tasks_filled", 1)
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salt = pmod(
        xxhash64(salt_by),
        when(has_null_key, shuffle_partitions(df.sparkSession)).otherwise(n_salts),
    )
    salted_df = df.join(hot_keys_df, list(keys), "left").withColumn("salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("tasks_filled")
        .join(replicated_df.drop("tasks_filled"), [*keys, "salt"], how)
        .drop("salt")
    )
