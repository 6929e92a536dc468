"""Exact percentiles without a global sort or loading a whole column into one task.

Spark's ``percentile`` collects every distinct value in a single buffer. This module instead builds a
histogram of narrow logarithmic buckets in a first scan. Each subsequent scan refines only the buckets
that contain a target rank, until each holds one distinct value. Only bucket counts are shuffled, and the
number of buckets is bounded by the range of a double, not by the data size. Two scans suffice for
millions of rows, three or four for trillions.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, log, rint, signum, when

from sparkscore.operators.columns import literal_at, stack_non_missing
from sparkscore.runtime import collect_tuples

# Number of buckets per natural log unit in the first scan.
LOG_BUCKETS = 64
# Shifts the log of the smallest double above zero, so buckets of positive and negative values never overlap.
LOG_OFFSET = 746
# Number of sub-buckets per bucket in each refinement scan.
SUB_BUCKETS = 8_192
# Buckets with at most this many values are grouped by exact value.
SMALL_BUCKET = 32_768


class _Bucket(NamedTuple):
    """A histogram bucket of ``count`` values in ``[low, high]``; ``before`` is the number of smaller values."""

    column: str
    before: int
    count: int
    low: float
    high: float


def exact_percentiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's percentiles, interpolating linearly at ``fraction * (n - 1)`` in its sorted values.

    Nulls and NaN are ignored. A column with no values returns ``None`` for every fraction.
    """
    if not columns:
        return {}
    log_bucket = rint(
        signum("value") * (log(F.abs("value")) + LOG_OFFSET) * LOG_BUCKETS
    )
    histograms = _count_buckets(
        stack_non_missing(df, columns), log_bucket, [(name, 0) for name in columns]
    )

    positions: dict[str, list[Fraction]] = {}
    rank_buckets: dict[tuple[str, int], _Bucket] = {}
    for name, histogram in zip(columns, histograms):
        if histogram:
            last_rank = histogram[-1].before + histogram[-1].count - 1
            positions[name] = [
                Fraction(str(fraction)) * last_rank for fraction in fractions
            ]
            ranks = {
                round_fn(position)
                for position in positions[name]
                for round_fn in (math.floor, math.ceil)
            }
            rank_buckets |= {
                (name, rank): _find_bucket(histogram, rank) for rank in ranks
            }

    while unresolved := sorted(
        {bucket for bucket in rank_buckets.values() if bucket.low < bucket.high}
    ):
        sub_buckets = dict(zip(unresolved, _split_buckets(df, unresolved)))
        rank_buckets = {
            (name, rank): _find_bucket(sub_buckets.get(b, [b]), rank)
            for (name, rank), b in rank_buckets.items()
        }

    def interpolate(name: str, position: Fraction) -> float:
        low = rank_buckets[name, math.floor(position)].low
        high = rank_buckets[name, math.ceil(position)].low
        return low if low == high else low + (high - low) * float(position % 1)

    percentiles = {
        name: [interpolate(name, position) for position in targets]
        for name, targets in positions.items()
    }
    return {name: percentiles.get(name, [None] * len(fractions)) for name in columns}


def _find_bucket(histogram: list[_Bucket], rank: int) -> _Bucket:
    return histogram[
        bisect_right(histogram, rank, key=lambda bucket: bucket.before) - 1
    ]


def _split_buckets(df: DataFrame, buckets: list[_Bucket]) -> list[list[_Bucket]]:
    """Split each bucket into sub-buckets in a single scan, filtering out rows outside the buckets."""
    in_bucket = [
        col(bucket.column).cast("double").between(bucket.low, bucket.high)
        for bucket in buckets
    ]
    values = [
        when(condition, col(bucket.column))
        for condition, bucket in zip(in_bucket, buckets)
    ]
    candidates = df.filter(isnotnull(coalesce(*values)))

    value = col("value")
    parent = literal_at(
        [b._asdict() for b in buckets], "struct<count: long, low: double, high: double>"
    )
    sub_bucket = when(parent["count"] <= SMALL_BUCKET, value)
    sub_bucket = sub_bucket.otherwise(
        rint((value - parent.low) / (parent.high - parent.low) * SUB_BUCKETS)
    )
    return _count_buckets(
        stack_non_missing(candidates, values),
        sub_bucket,
        [(b.column, b.before) for b in buckets],
    )


def _count_buckets(
    values: DataFrame, bucket: Column, rank_offsets: list[tuple[str, int]]
) -> list[list[_Bucket]]:
    """Build a sorted histogram per ``column_no``; ``rank_offsets`` gives its column name and starting rank."""
    bucket_stats = values.groupBy("column_no", bucket.alias("bucket")).agg(
        F.min("value"), F.max("value"), F.count("value")
    )
    histograms: list[list[_Bucket]] = [[] for _ in rank_offsets]
    for column_no, low, high, count in sorted(
        collect_tuples(bucket_stats.drop("bucket"))
    ):
        name, first_rank = rank_offsets[column_no]
        histogram = histograms[column_no]
        before = histogram[-1].before + histogram[-1].count if histogram else first_rank
        histogram.append(_Bucket(name, before, count, low, high))
    return histograms
