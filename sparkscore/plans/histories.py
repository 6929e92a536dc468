"""Jobs that analyse the logged metric histories of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, timestamp_millis

from sparkscore.functions.numeric import finite_or_null
from sparkscore.operators.metric_log import epoch_times, with_point_numbers, step_values
from sparkscore.operators.replay import replay_early_stop, replay_plateau
from sparkscore.sources.tables import read_table


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged metric points, including duplicates, numbered in step order per run and metric."""
    numbered_df = with_point_numbers(read_table(spark, data_dir, "run_metrics"))
    logged_at = timestamp_millis("ts_ms").alias("logged_at")
    return numbered_df.select(
        "run_id", "metric", "point_no", "step", "metric_value", logged_at
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's wall-clock duration, with epoch timings derived from its validation loss timestamps."""
    runs_df = read_table(spark, data_dir, "runs").selectExpr(
        "run_id",
        "timestamp_millis(start_ms) AS started_at",
        "timestamp_millis(end_ms) AS ended_at",
        "IF(end_ms >= start_ms, (end_ms - start_ms) / 1000, NULL) AS duration_s",
    )
    epoch_times_df = epoch_times(read_table(spark, data_dir, "run_metrics"), "val_loss")
    return runs_df.join(epoch_times_df, "run_id", "left").fillna(0, ["n_epochs"])


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and validation loss and AUC at the step with each run's lowest finite validation loss."""
    metrics = ("train_loss", "val_loss", "train_roc_auc", "val_roc_auc")
    steps_df = step_values(read_table(spark, data_dir, "run_metrics"), metrics)
    finite_df = steps_df.withColumns(
        {c: finite_or_null(col(c)) for c in metrics}
    ).filter("val_loss IS NOT NULL")
    best_step = min_by(struct("step", *metrics), struct("val_loss", "step")).alias(
        "lowest"
    )
    best_df = finite_df.groupBy("run_id").agg(best_step).select("run_id", "lowest.*")
    return best_df.selectExpr(
        "*",
        "val_loss - train_loss AS loss_gap",
        "train_roc_auc - val_roc_auc AS auc_gap",
    )


def early_stop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on each run's validation losses to find its best epoch and stopping epoch."""
    return replay_early_stop(
        _read_validation_losses(spark, data_dir),
        read_table(spark, data_dir, "run_params"),
    )


def plateau_lr_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the learning rate schedule on each run's validation losses, halving the rate on a plateau."""
    return replay_plateau(
        _read_validation_losses(spark, data_dir),
        read_table(spark, data_dir, "run_params"),
    )


def _read_validation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return step_values(read_table(spark, data_dir, "run_metrics"), ["val_loss"])
