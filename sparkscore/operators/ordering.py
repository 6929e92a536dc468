"""Running totals and lead/lag values over sorted groups of any size.

A window partitioned by group sorts each group in a single task. This module instead range-partitions the rows into
similarly sized slices using sampled bounds, so a large group spans many slices, and one shuffle sends each slice
to its own task. Windows run within each slice, and one summary row per slice carries results across boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    first,
    from_json,
    get,
    isnull,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sparkscore.operators.columns import record
from sparkscore.runtime import cached, materialize_to_parquet, shuffle_partitions

SLICE_COLUMN = "slice_no"

# Config key for the minimum distinct rows per slice, which avoids splitting small tables into tiny tasks.
MIN_SLICE_ROWS_KEY = "spark.sparkscore.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 16_384
# Config key for the approximate maximum distinct rows a task sorts or aggregates. Larger tables get more slices.
MAX_SLICE_ROWS_KEY = "spark.sparkscore.maxSliceRows"
DEFAULT_MAX_SLICE_ROWS = 524_288
SAMPLES_PER_SLICE = 32

Terms = Mapping[str, Column | str]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with an unbounded frame that shares its sort with ``cumulative_window``."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class _SlicePlan(NamedTuple):
    """A sample-based partitioning plan. ``bounds`` is a constant array of lower bounds for slices after the first."""

    n_slices: int
    bounds: Column
    n_keys: int
    ties_are_common: bool


@dataclass(frozen=True)
class GroupOrder:
    """An ascending sort order within groups, nulls first.

    Rows tied on ``order`` share a slice, where ``ties`` orders them. Aggregate or break large ties first to avoid skew.
    """

    group: Sequence[str]
    order: Sequence[Column | str]
    ties: Sequence[Column | str] = ()

    @property
    def within_slice(self) -> WindowSpec:
        """The ordered window over a group's rows within one slice."""
        return Window.partitionBy(SLICE_COLUMN, *self.group).orderBy(
            *self.order, *self.ties
        )

    @property
    def across_slices(self) -> WindowSpec:
        """The ordered window over a group's slices, for inputs with one row per group and slice."""
        return Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)

    def cut(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add the slice number and repartition by it, so per-slice windows and aggregates need no further shuffle.

        Bounds are estimated from a sample of the distinct sort keys. Pass ``like`` to sample another DataFrame
        that has the same keys and is cheaper to scan, such as the input that ``df`` was aggregated from.
        """
        return self._cut_into(
            _fit_slices((df if like is None else like).select(self._key.alias("key"))),
            df,
        )

    def cut_tally(
        self, df: DataFrame, count_cols: Sequence[str], ties_may_stay: bool = False
    ) -> DataFrame:
        """Sum the integer ``count_cols`` grouped by all other columns, and partition the result as in ``cut``.

        A map-side aggregate holds every distinct row in its task. If the distinct keys exceed the slice limit, rows
        are instead pre-aggregated per Arrow batch to reduce hot-key skew, then fully aggregated within each slice.
        With ``ties_may_stay``, that final aggregation is skipped unless it would at least halve the row count.
        """
        keys = [name for name in df.columns if name not in count_cols]
        sum_exprs = [F.sum(name).alias(name) for name in count_cols]
        plan = _fit_slices(df.select(self._key.alias("key")))
        if plan.n_keys <= _max_slice_rows(df):
            return self._cut_into(plan, df.groupBy(*keys).agg(*sum_exprs))
        sliced_df = self._cut_into(plan, _pre_aggregate_batches(df, keys, count_cols))
        return (
            sliced_df
            if ties_may_stay and not plan.ties_are_common
            else sliced_df.groupBy(SLICE_COLUMN, *keys).agg(*sum_exprs)
        )

    @property
    def _key(self) -> Column:
        parts = [
            col(part) if isinstance(part, str) else part
            for part in (*self.group, *self.order)
        ]
        return record(**{f"part_{i}": part for i, part in enumerate(parts)})

    def _cut_into(self, plan: _SlicePlan, df: DataFrame) -> DataFrame:
        n_slices = plan.n_slices
        bounds = plan.bounds
        key = self._key
        sliced_df = df.withColumn(SLICE_COLUMN, lit(0))
        slice_no = col(SLICE_COLUMN)
        for power in reversed(range((n_slices - 1).bit_length())):
            at_or_above_bound = get(bounds, slice_no + (2**power - 1)) <= key
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN, slice_no + when(at_or_above_bound, 2**power).otherwise(0)
            )
        return sliced_df.repartitionById(n_slices, SLICE_COLUMN)

    def accumulate(
        self,
        sliced_df: DataFrame,
        running: Terms,
        totals: Terms | None = None,
        following: Terms | None = None,
        preceding: Terms | None = None,
    ) -> DataFrame:
        """Add window columns to the output of ``cut``, sorting and materialising it once for all downstream reads.

        ``running`` expressions are summed through the current row, and ``totals`` over the whole group. ``following``
        (lead) and ``preceding`` (lag) expressions must be non-null and use the group's next or previous row, if any.
        """
        totals, following, preceding, window = (
            totals or {},
            following or {},
            preceding or {},
            self.within_slice,
        )
        result_cols = {
            name: F.sum(expr).over(cumulative_window(window))
            for name, expr in running.items()
        }
        result_cols |= {
            name: F.sum(expr).over(whole(window)) for name, expr in totals.items()
        }
        result_cols |= {
            name: lead(expr).over(window) for name, expr in following.items()
        }
        result_cols |= {
            name: lag(expr).over(window) for name, expr in preceding.items()
        }
        boundary_cols = {
            f"first_{name}": first(expr).over(cumulative_window(window))
            for name, expr in following.items()
        }
        boundary_cols |= {
            f"last_{name}": last(expr).over(cumulative_window(window))
            for name, expr in preceding.items()
        }
        boundary_cols["ends_slice"] = isnull(lead(lit(True)).over(window))

        observation = Observation()
        materialized_df = materialize_to_parquet(
            sliced_df.withColumns(result_cols | boundary_cols).observe(
                observation, F.max(SLICE_COLUMN).alias("last_slice")
            )
        )
        if observation.get["last_slice"] != 0:
            materialized_df = self._carry_over(
                materialized_df, running, totals, following, preceding
            )
        return materialized_df.select(*sliced_df.columns, *result_cols)

    def _carry_over(
        self,
        materialized_df: DataFrame,
        running: Terms,
        totals: Terms,
        following: Terms,
        preceding: Terms,
    ) -> DataFrame:
        """Adjust the window results of groups that span multiple slices, using the last row of each slice."""
        window = self.across_slices
        carry_cols = {
            name: F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for name in running
        }
        carry_cols |= {name: F.sum(name).over(whole(window)) for name in totals}
        carry_cols |= {name: lead(f"first_{name}").over(window) for name in following}
        carry_cols |= {name: lag(f"last_{name}").over(window) for name in preceding}
        adjusted_cols = {
            name: F.expr(f"{name} + coalesce(carry.{name}, 0)") for name in running
        }
        adjusted_cols |= {name: coalesce(f"carry.{name}", name) for name in totals}
        adjusted_cols |= {
            name: coalesce(name, f"carry.{name}") for name in (*following, *preceding)
        }

        keyed_df = materialized_df.withColumn(
            "slice_key", struct(SLICE_COLUMN, *self.group)
        )
        n_slices = count(lit(1)).over(whole(window)).alias("n_slices")
        slice_ends_df = keyed_df.filter("ends_slice").select(
            "slice_key", record(**carry_cols).alias("carry"), n_slices
        )
        # Each slice boundary splits at most one group, so there are fewer than two carry rows per slice to broadcast.
        carry_df = materialized_df.sparkSession.createDataFrame(
            slice_ends_df.filter("n_slices > 1").toArrow()
        )
        return keyed_df.join(broadcast(carry_df), "slice_key", "left").withColumns(
            adjusted_cols
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based bigint row number within each group."""
        return self.accumulate(self.cut(df), {output_col: lit(1)}).drop(SLICE_COLUMN)


def _max_slice_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_SLICE_ROWS_KEY, str(DEFAULT_MAX_SLICE_ROWS))
    )


def _pre_aggregate_batches(
    df: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    def sum_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "sum") for name in count_cols])
            )
            yield from sums.rename_columns(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    counts_df = df.select(*keys, *[col(name).cast("bigint") for name in count_cols])
    return counts_df.mapInArrow(sum_by_key, counts_df.schema)


def _fit_slices(keys_df: DataFrame) -> _SlicePlan:
    """Plan slices over ``key``: one per shuffle partition, adjusted to respect the minimum and maximum slice sizes.

    Keys are sampled by hash, so each counts once regardless of its frequency. An initial fixed-rate sample
    estimates key cardinality and is then downsampled to ``SAMPLES_PER_SLICE`` or slightly more keys per slice.
    """
    spark = keys_df.sparkSession
    sample_modulus = max(
        int(spark.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS)))
        // SAMPLES_PER_SLICE,
        1,
    )
    with cached(
        keys_df.filter(xxhash64("key") % sample_modulus == 0).groupBy("key").count()
    ) as sample_df:
        n_sampled, ties_are_common = sample_df.selectExpr(
            "count(*)", "coalesce(avg(count) >= 2, false)"
        ).first()
        max_slices = n_sampled // SAMPLES_PER_SLICE
        n_keys = n_sampled * sample_modulus
        n_slices = min(
            max_slices,
            max(
                shuffle_partitions(spark), math.ceil(n_keys / _max_slice_rows(keys_df))
            ),
        )
        if n_slices < 2:
            return _SlicePlan(1, array(), n_keys, ties_are_common)
        downsampled_df = sample_df.filter(
            xxhash64("key") % (sample_modulus * (max_slices // n_slices)) == 0
        )
        bounds_sql = f"to_json(transform(sequence(1L, {n_slices - 1}), i -> keys[i * size(keys) div {n_slices}]))"
        (bounds_json,) = (
            downsampled_df.agg(sort_array(collect_list("key")).alias("keys"))
            .selectExpr(bounds_sql)
            .first()
        )
    key_type = keys_df.schema["key"].dataType.simpleString()
    return _SlicePlan(
        n_slices,
        from_json(lit(bounds_json), f"array<{key_type}>"),
        n_keys,
        ties_are_common,
    )
