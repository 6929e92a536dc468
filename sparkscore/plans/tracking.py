"""Jobs that import a tracking directory into the run registry.

Merged tables are written as copies in ``out_dir``. Each table's merge is atomic and idempotent,
so an interrupted job can safely be rerun. If ``out_dir`` is the data directory itself,
the registry jobs and streams see the merged rows, and training can continue recording runs there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count_if, lit

from sparkscore.operators.merging import upsert
from sparkscore.operators.metric_log import last_point
from sparkscore.runtime import run_concurrently, materialize_to_parquet
from sparkscore.sources import tracking
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import merge_into, read_table


def parse_metric_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the per-metric history files into typed points. Invalid nonempty lines go to ``metric_quarantine``."""
    lines = _read_metric_lines(spark, data_dir)
    _quarantine_metric_lines(lines, Outputs.of(spark, out_dir, "parse_metric_files"))
    return lines.filter("is_good").select(
        "file_path", "line_no", *tracking.POINT_COLUMNS
    )


def parse_param_tag_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the single-value files into a table of run parameters and tags."""
    return tracking.parse_params_and_tags(read_table(spark, data_dir, "run_files"))


def merge_metric_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the tracking directory's metric points into a copy of ``run_metrics``, dropping duplicates.

    Returns the existing and added point counts and the last point for each run and metric.
    """
    merged = _merge_metric_points(
        spark, data_dir, Outputs.of(spark, out_dir, "merge_metric_history")
    )
    return merged.groupBy("run_id", "metric").agg(
        count_if(~col("is_new")).alias("n_before"),
        count_if("is_new").alias("n_added"),
        last_point()["step"].alias("last_step"),
        last_point()["metric_value"].alias("last_value"),
    )


def import_run_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the tracking directory's runs into copies of ``runs``, ``run_params`` and ``run_metrics``.

    Invalid metadata files go to ``description_quarantine``. Returns every run with its ``outcome``.
    """
    out = Outputs.of(spark, out_dir, "import_run_store")
    run_files = read_table(spark, data_dir, "run_files")
    metadata = tracking.parse_run_metadata(run_files)
    invalid_metadata = metadata.filter("reason IS NOT NULL").select(
        "file_path", "file_text", "reason"
    )
    runs, *_ = run_concurrently(
        spark,
        lambda: _upsert_into(
            "runs", tracking.runs_from_metadata(metadata), ["run_id"], data_dir, out
        ),
        lambda: _upsert_into(
            "run_params", tracking.params(run_files), ["run_id", "param"], data_dir, out
        ),
        lambda: _merge_metric_points(spark, data_dir, out),
        lambda: out.table("description_quarantine", invalid_metadata),
    )
    return runs


def import_experiments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the tracking directory's experiment metadata into a copy of ``experiments`` so its runs can be listed.

    Each metadata file inserts or fully replaces its experiment. Returns every experiment with its ``outcome``.
    """
    out = Outputs.of(spark, out_dir, "import_experiments")
    metadata = tracking.parse_experiment_metadata(
        read_table(spark, data_dir, "run_files")
    )
    return _upsert_into("experiments", metadata, ["experiment_id"], data_dir, out)


def _upsert_into(
    table_name: str, updates: DataFrame, keys: list[str], data_dir: str, out: Outputs
) -> DataFrame:
    return merge_into(
        out.spark,
        data_dir,
        out.folder,
        table_name,
        lambda existing: upsert(existing, updates, keys),
    )


def _read_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_to_parquet(
        tracking.parse_metric_lines(read_table(spark, data_dir, "run_files"))
    )


def _quarantine_metric_lines(lines: DataFrame, out: Outputs) -> None:
    out.table(
        "metric_quarantine",
        lines.filter("NOT is_good").select("file_path", "line_no", "line_text"),
    )


def _merge_metric_points(spark: SparkSession, data_dir: str, out: Outputs) -> DataFrame:
    """Merge metric points into ``run_metrics`` and return the result, with ``is_new`` flagging the added points."""
    lines = _read_metric_lines(spark, data_dir)
    incoming = lines.filter("is_good").select(
        *tracking.POINT_COLUMNS, lit(True).alias("is_new")
    )

    def merge(existing: DataFrame) -> DataFrame:
        points = existing.withColumn("is_new", lit(False)).unionByName(incoming)
        return points.groupBy(*tracking.POINT_COLUMNS).agg(
            bool_and("is_new").alias("is_new")
        )

    merged, _ = run_concurrently(
        spark,
        lambda: merge_into(
            spark, data_dir, out.folder, "run_metrics", merge, added_if="is_new"
        ),
        lambda: _quarantine_metric_lines(lines, out),
    )
    return merged
