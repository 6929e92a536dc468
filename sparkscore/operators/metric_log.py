"""Queries over the append-only metric log, which may contain duplicate and out-of-order steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lag,
    max_by,
    min_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from sparkscore.operators.joins import find_hot_keys
from sparkscore.operators.ordering import GroupOrder

# Steps are 32-bit, so blocks of 2^16 steps bound both the size of a block and the number of blocks in a run.
STEP_BLOCK_BITS = 16


def last_point(condition: Column | None = None) -> Column:
    """Return an aggregate selecting the last point by ``step``, ``ts_ms``, then ``metric_value`` (NaN sorts last)."""
    point = struct("step", "ts_ms", "metric_value")
    return F.max(point if condition is None else when(condition, point))


def _last_values(
    points_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    agg_exprs = [
        last_point(col("metric") == name)["metric_value"].alias(name)
        for name in metrics
    ]
    return points_df.filter(col("metric").isin(*metrics)).groupBy(*keys).agg(*agg_exprs)


def final_values(points_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per run that logged any of ``metrics``, with a column for each metric's last value."""
    return _last_values(points_df, ["run_id"], metrics)


def step_values(points_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per run and step with a column per metric, keeping the latest value for duplicate steps."""
    return _last_values(points_df, ["run_id", "step"], metrics)


def with_point_numbers(points_df: DataFrame) -> DataFrame:
    """Add ``point_no``, the row number within each run and metric, ordered by step, value and timestamp.

    Most series are short and use a plain window. Only those too large for one task are range-partitioned into slices.
    """
    series_keys = ["run_id", "metric"]
    order_cols = ["step", "metric_value", "ts_ms"]
    point_no = (
        row_number()
        .over(Window.partitionBy(*series_keys).orderBy(*order_cols))
        .cast("bigint")
    )
    hot_keys_table = find_hot_keys(points_df, series_keys).toArrow()
    if not hot_keys_table.num_rows:
        return points_df.withColumn("point_no", point_no)

    hot_keys_df = broadcast(points_df.sparkSession.createDataFrame(hot_keys_table))
    # Exact duplicates are interchangeable, so break ties by input partition to spread them across slices.
    skewed_df = points_df.join(hot_keys_df, series_keys, "left_semi").withColumn(
        "input_partition", spark_partition_id()
    )
    numbered_df = (
        GroupOrder(series_keys, [*order_cols, "input_partition"])
        .numbered(skewed_df, "point_no")
        .drop("input_partition")
    )
    return (
        points_df.join(hot_keys_df, series_keys, "left_anti")
        .withColumn("point_no", point_no)
        .unionByName(numbered_df)
    )


def epoch_times(points_df: DataFrame, metric: str) -> DataFrame:
    """Compute each run's step count for ``metric`` and the mean and maximum time between consecutive steps.

    Each step uses its earliest timestamp. Gaps are computed within blocks of steps, then across block boundaries.
    """
    steps_df = (
        points_df.filter(col("metric") == metric)
        .groupBy("run_id", "step")
        .agg(F.min("ts_ms").alias("ts_ms"))
    )
    intra_block_gap = col("ts_ms") - lag("ts_ms").over(
        Window.partitionBy("run_id", "block").orderBy("step")
    )
    blocks_df = (
        steps_df.withColumn("block", shiftright("step", STEP_BLOCK_BITS))
        .withColumn("gap", intra_block_gap)
        .groupBy("run_id", "block")
        .agg(
            count("*").alias("n_steps"),
            F.max("gap").alias("gap"),
            min_by("ts_ms", "step").alias("first_ms"),
            max_by("ts_ms", "step").alias("last_ms"),
        )
    )
    inter_block_gap = col("first_ms") - lag("last_ms").over(
        Window.partitionBy("run_id").orderBy("block")
    )
    elapsed_ms = max_by("last_ms", "block") - min_by("first_ms", "block")
    return (
        blocks_df.withColumn("gap", greatest("gap", inter_block_gap))
        .groupBy("run_id")
        .agg(
            F.sum("n_steps").alias("n_epochs"),
            try_divide(elapsed_ms / 1000, F.sum("n_steps") - 1).alias("mean_epoch_s"),
            (F.max("gap") / 1000).alias("max_epoch_s"),
        )
    )
