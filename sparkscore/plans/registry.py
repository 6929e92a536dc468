"""Jobs that search and compare the training runs in the registry.

"Active" experiments and runs are those whose ``lifecycle_stage`` is exactly ``active``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    nanvl,
    pmod,
    row_number,
    xxhash64,
)

from sparkscore.functions.numeric import fill_null
from sparkscore.functions.text import (
    parse_boolean,
    parse_decimal,
    parse_integer,
    parse_integer_list,
)
from sparkscore.operators.columns import record
from sparkscore.operators.joins import LookupTable
from sparkscore.operators.metric_log import final_values, step_values
from sparkscore.operators.ordering import GroupOrder
from sparkscore.plans.holdout import best_f1_threshold
from sparkscore.runtime import checkpoint, run_concurrently, shuffle_partitions
from sparkscore.schema import QUALITY_METRICS
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.registry import active, finished_runs_with_metric
from sparkscore.sources.tables import merge_into, read_table

log = logging.getLogger(__name__)

PRODUCTION_STAGE = "prod"

# Maps each learning curve to its metric name.
CURVES = {"loss": "loss", "auc": "roc_auc"}

# Parsers that convert each parameter's trimmed string to a typed value.
PARAM_PARSERS = {
    "hidden_layers": parse_integer_list,
    "activation": lambda text: text,
    "optimizer": lower,
    "batch_norm": parse_boolean,
    **dict.fromkeys(("dropout", "learning_rate", "weight_decay"), parse_decimal),
    **dict.fromkeys(
        ("batch_size", "epochs", "early_stopping_patience"),
        lambda text: parse_integer(text, "int"),
    ),
}
TUNED_PARAMS = tuple(
    name for name in PARAM_PARSERS if name not in ("epochs", "early_stopping_patience")
)


def list_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active experiments with their storage location and active run count."""
    run_counts = active(spark, data_dir, "runs").groupBy("experiment_id").count()
    experiments = active(spark, data_dir, "experiments").join(
        run_counts, "experiment_id", "left"
    )
    return experiments.withColumn("n_runs", fill_null("count", 0)).drop("count")


def list_recent_runs(
    spark: SparkSession, data_dir: str, experiment: str | None = None, top: int = 30
) -> DataFrame:
    """List the most recently started active runs per active experiment, or for ``experiment``, which must exist."""
    experiments = _read_experiments(spark, data_dir, experiment)
    recent_runs = _get_latest_runs(active(spark, data_dir, "runs"), top).join(
        experiments, "experiment_id"
    )
    return recent_runs.select(
        "run_id", "experiment_name", "place", "run_name", "start_ms"
    )


def find_runs_by_name(
    spark: SparkSession, data_dir: str, pattern: str = "phase2_", top: int = 50
) -> DataFrame:
    """Return the latest active runs whose name matches a case-insensitive regex, per active experiment."""
    matches = active(spark, data_dir, "runs").filter(
        col("run_name").rlike(f"(?iu){pattern}")
    )
    latest_runs = checkpoint(
        _get_latest_runs(matches, top).join(
            _read_experiments(spark, data_dir), "experiment_id"
        )
    )
    if latest_runs.isEmpty():
        log.warning("no run name matches %r", pattern)
    return latest_runs.select(
        "run_id", "experiment_id", "experiment_name", "place", "run_name"
    )


def learning_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiment: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Return training and validation loss and AUC by epoch for the latest active run per experiment and run name.

    ``experiment`` and ``run_name`` are optional filters and must exist if given. Writes ``learning_curves``.
    """
    name_filter = (
        isnotnull("run_name") if run_name is None else col("run_name") == run_name
    )
    runs_by_name = (
        active(spark, data_dir, "runs")
        .filter(name_filter)
        .groupBy("experiment_id", "run_name")
    )
    latest = runs_by_name.agg(
        expr("min_by(run_id, struct(-start_ms, run_id)) AS run_id")
    )
    selected_runs = latest.join(
        _read_experiments(spark, data_dir, experiment), "experiment_id"
    ).drop("experiment_id")
    if run_name is not None and selected_runs.isEmpty():
        raise LookupError(f"there is no active run named {run_name!r}")

    metrics = [
        f"{split}_{metric}" for metric in CURVES.values() for split in ("train", "val")
    ]
    run_lookup = LookupTable(selected_runs, ["run_id"])
    step_metrics = step_values(
        _read_run_metrics(run_lookup, metrics, spark, data_dir), metrics
    )
    curve_structs = [
        record(
            curve=lit(curve),
            train_value=col(f"train_{metric}"),
            val_value=col(f"val_{metric}"),
        )
        for curve, metric in CURVES.items()
    ]
    curves = (
        run_lookup.join_to(step_metrics, "inner", salt_by="step")
        .select("*", inline(array(*curve_structs)))
        .filter("train_value IS NOT NULL OR val_value IS NOT NULL")
        .select(
            "run_id",
            "curve",
            "step",
            "experiment_name",
            "run_name",
            "train_value",
            "val_value",
        )
    )
    return Outputs.of(spark, out_dir, "learning_curves").table(
        "learning_curves", curves
    )


def production_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active run tagged ``prod`` in each active experiment, with its final validation metrics."""
    tagged_runs = active(spark, data_dir, "runs").filter(
        col("stage") == PRODUCTION_STAGE
    )
    latest_run = expr(
        "min_by(struct(run_id, run_name, start_ms), struct(-start_ms, run_id)) AS run"
    )
    latest_per_experiment = tagged_runs.groupBy("experiment_id").agg(
        count("*").alias("n_tagged"), latest_run
    )
    joined = _read_experiments(spark, data_dir).join(
        latest_per_experiment, "experiment_id"
    )
    prod_runs = checkpoint(joined.select("*", "run.*").drop("run"))
    metrics = ("final_val_f1", "final_val_roc_auc")
    run_metrics = final_values(
        _read_run_metrics(LookupTable(prod_runs, ["run_id"]), metrics, spark, data_dir),
        metrics,
    )
    return prod_runs.join(run_metrics, "run_id", "left").select(
        *prod_runs.columns, *metrics
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's active runs by final validation F1 and include their other final metrics."""
    metrics = final_values(
        read_table(spark, data_dir, "run_metrics"),
        [f"final_val_{name}" for name in QUALITY_METRICS],
    )
    runs = active(spark, data_dir, "runs").select("run_id", "experiment_id", "run_name")
    f1 = nanvl("f1", lit(None))
    f1_order = GroupOrder(["experiment_id"], [f1.isNull(), -f1, "run_id"])
    ranked_runs = f1_order.numbered(
        checkpoint(runs.join(metrics.toDF("run_id", *QUALITY_METRICS), "run_id")),
        "place",
    )
    return ranked_runs.select(*runs.columns, "place", *QUALITY_METRICS)


def run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's string parameters into one typed row. Missing or invalid values become null."""
    params = read_table(spark, data_dir, "run_params").filter(
        col("param").isin(*PARAM_PARSERS)
    )
    pivoted_params = params.groupBy("run_id").agg(
        *[
            expr(
                f"max(IF(param = '{name}', nullif(trim(param_value), ''), NULL)) AS {name}"
            )
            for name in PARAM_PARSERS
        ]
    )
    configs = (
        read_table(spark, data_dir, "runs")
        .select("run_id")
        .join(pivoted_params, "run_id", "left")
    )
    typed_configs = configs.withColumns(
        {name: parse(col(name)) for name, parse in PARAM_PARSERS.items()}
    )
    layers_col, *other_cols = PARAM_PARSERS
    return typed_configs.select(
        "run_id", layers_col, array_size(layers_col).alias("n_layers"), *other_cols
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate final validation AUC by each tuned hyperparameter's raw string value, over finished active runs."""
    runs = _read_finished_runs(spark, data_dir, "final_val_roc_auc").selectExpr(
        "run_id", "final_val_roc_auc AS auc"
    )
    params = read_table(spark, data_dir, "run_params").filter(
        col("param").isin(*TUNED_PARAMS)
    )
    return (
        params.join(runs, "run_id")
        .groupBy("param", "param_value")
        .agg(
            count("*").alias("n_runs"),
            avg("auc").alias("mean_auc"),
            F.max("auc").alias("max_auc"),
            expr("min_by(run_id, struct(-auc, run_id)) AS best_run_id"),
        )
    )


def promote_winning_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each active experiment's best finished run by F1 and publish it with its best-F1 threshold.

    Writes ``promotions`` (run id and threshold with four decimals) and tags those runs ``prod`` in a copy of ``runs``.
    """
    out = Outputs.of(spark, out_dir, "promote_winning_run")
    thresholds = best_f1_threshold(spark, data_dir).select("run_id", "threshold")
    candidates = _read_finished_runs(spark, data_dir, "final_val_f1").join(
        thresholds, "run_id"
    )
    best_sql = "min_by(struct(run_id, run_name, final_val_f1, threshold), struct(-final_val_f1, -start_ms, run_id))"
    best = candidates.groupBy("experiment_id").agg(
        count("*").alias("n_candidates"), expr(best_sql).alias("winner")
    )
    joined = best.join(_read_experiments(spark, data_dir), "experiment_id")
    promoted_runs = checkpoint(
        joined.select("experiment_id", "n_candidates", "winner.*")
    )

    def tag_promoted_runs(runs: DataFrame) -> DataFrame:
        tagged = runs.join(
            promoted_runs.select("run_id", lit(PRODUCTION_STAGE).alias("new_stage")),
            "run_id",
            "left",
        )
        return tagged.withColumn("stage", coalesce("new_stage", "stage")).drop(
            "new_stage"
        )

    text_exprs = (
        "run_id AS run_id_txt",
        "format_string('%.4f', threshold) AS threshold_txt",
    )
    run_concurrently(
        spark,
        lambda: merge_into(spark, data_dir, out.folder, "runs", tag_promoted_runs),
        lambda: out.table(
            "promotions", promoted_runs.selectExpr("experiment_id", *text_exprs)
        ),
    )
    return promoted_runs


def _read_run_metrics(
    run_lookup: LookupTable, metrics: Sequence[str], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read the metric points for the given runs and metrics, filtering before any aggregation."""
    points = read_table(spark, data_dir, "run_metrics").filter(
        col("metric").isin(*metrics)
    )
    return run_lookup.join_to(points, "left_semi", salt_by="step")


def _read_experiments(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    experiments = active(spark, data_dir, "experiments").select(
        "experiment_id", "experiment_name"
    )
    if name is not None:
        experiments = experiments.filter(col("experiment_name") == name)
        if experiments.isEmpty():
            raise LookupError(f"there is no active experiment named {name!r}")
    return experiments


def _get_latest_runs(runs: DataFrame, top: int) -> DataFrame:
    """Return the latest ``top`` runs per experiment. A salted first pass limits skew from very large experiments."""

    def take_top_n(df: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy("experiment_id", *salt_cols).orderBy(
            desc("start_ms"), "run_id"
        )
        return df.withColumn("place", row_number().over(window)).filter(
            col("place") <= top
        )

    return take_top_n(
        take_top_n(
            runs, pmod(xxhash64("run_id"), shuffle_partitions(runs.sparkSession))
        )
    )


def _read_finished_runs(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return finished_runs_with_metric(
        active(spark, data_dir, "runs"),
        read_table(spark, data_dir, "run_metrics"),
        metric,
    )
