"""Streaming jobs that monitor training input statistics and run metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, isnull, pmod, xxhash64

from sparkscore.operators.cleaning import CleaningModel
from sparkscore.operators.columns import literal_at, stack_values
from sparkscore.operators.joins import LookupTable
from sparkscore.operators.merging import last_per_key
from sparkscore.operators.metric_log import last_point
from sparkscore.operators.preprocessing import mean_and_scale
from sparkscore.operators.replay import replay_early_stop
from sparkscore.runtime import collect_tuples, materialize_to_parquet
from sparkscore.schema import MEASURES
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.snapshots import KeyedTable
from sparkscore.sources.tables import read_table, stream_table
from sparkscore.streaming.running import (
    SMALL_STATE_PARTITIONS,
    foreach_batch_writer,
    upsert_streaming_aggregate,
    run,
)

# Number of buckets for tables keyed by run, so a micro-batch reads only the buckets that contain its runs.
RUN_BUCKETS = 64

LOSS_SCHEMA = "run_id string, step int, ts_ms bigint, val_loss double"
VERDICT_SCHEMA = "run_id string, patience int, best_step int, best_loss double, stop_step int, should_stop boolean"


def stream_scaler_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``scaler`` with the mean and scale of each capped measure as applicants arrive. State is ten rows."""
    out = Outputs.of(spark, out_dir, "stream_scaler_fit")
    unpivoted_df = stack_values(
        CleaningModel().apply(stream_table(spark, data_dir, "applicants_train")),
        MEASURES,
    )
    count_aggs = (
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_null"),
    )
    stats_df = unpivoted_df.groupBy("column_no").agg(
        *count_aggs, *mean_and_scale("value")
    )
    scaler_df = stats_df.select(
        literal_at(MEASURES, "string").alias("feature"),
        "n_values",
        "n_null",
        "mean",
        "scale",
    )
    return upsert_streaming_aggregate(
        scaler_df, ["feature"], out, "scaler", every, SMALL_STATE_PARTITIONS
    )


def stream_latest_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``latest_metrics`` with the latest data point and the number of points received per run and metric."""
    out = Outputs.of(spark, out_dir, "stream_latest_metrics")
    keys = ["run_id", "metric"]
    grouped_metrics = stream_table(spark, data_dir, "run_metrics").groupBy(*keys)
    latest_df = grouped_metrics.agg(
        last_point().alias("last"), count("*").alias("n_points")
    )
    flattened_df = latest_df.select(*keys, "last.*", "n_points")
    return upsert_streaming_aggregate(
        flattened_df, keys, out, "latest_metrics", every, bucket=_run_bucket()
    )


def stream_early_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``stop_verdicts`` with each run's early stopping decision, based on its full validation loss history.

    Late or corrected data can reverse a stop decision, so each run in a micro-batch is re-evaluated from its
    bucket of ``validation_losses``. The stream has no other state and upserts only changed verdicts.
    """
    out = Outputs.of(spark, out_dir, "stream_early_stop")
    key_cols = ["run_id", "step"]
    order_cols = ["ts_ms", "val_loss"]
    loss_table = KeyedTable(
        spark,
        out.path("validation_losses"),
        LOSS_SCHEMA,
        key_cols,
        _run_bucket(),
        order_cols,
    )
    verdict_table = KeyedTable(
        spark, out.path("stop_verdicts"), VERDICT_SCHEMA, ["run_id"], _run_bucket()
    )

    def update_verdicts(batch_df: DataFrame, batch_no: int) -> None:
        deduped_df = materialize_to_parquet(
            last_per_key(batch_df, key_cols, order_cols)
        )
        loss_table.upsert(deduped_df, batch_no)
        affected_runs = LookupTable(deduped_df.select("run_id").distinct(), ["run_id"])
        buckets = [
            bucket
            for (bucket,) in collect_tuples(deduped_df.select(_run_bucket()).distinct())
        ]
        history_df = loss_table.read(
            buckets, lambda df: affected_runs.join_to(df, "left_semi", salt_by="step")
        )
        params_df = affected_runs.join_to(
            read_table(spark, data_dir, "run_params"), "left_semi", salt_by="param"
        )
        existing_df = verdict_table.read(
            buckets, lambda df: affected_runs.join_to(df, "left_semi", salt_by="run_id")
        )
        updated_df = replay_early_stop(history_df, params_df).withColumn(
            "should_stop", isnotnull("stop_step")
        )
        verdict_table.upsert(
            updated_df.select(*existing_df.columns).subtract(existing_df), batch_no
        )

    val_loss_df = stream_table(spark, data_dir, "run_metrics").filter(
        "metric = 'val_loss'"
    )
    run(
        foreach_batch_writer(
            val_loss_df.selectExpr(*key_cols, "ts_ms", "metric_value AS val_loss"),
            update_verdicts,
        ),
        out,
        every,
    )
    return verdict_table.read()


def _run_bucket() -> Column:
    return pmod(xxhash64("run_id"), RUN_BUCKETS)
