"""Log and query training runs in the ``experiments``, ``runs``, ``run_params`` and ``run_metrics`` tables.

Each entry is a small Parquet file named after its key. Writes are idempotent: logging an entry again overwrites
its file, so a resumed run has no duplicate epochs. Registry jobs read the directory like any other data directory.
"""

from __future__ import annotations

import hashlib
import json
import math
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkscore.functions.numeric import is_finite
from sparkscore.operators.metric_log import final_values
from sparkscore.schema import FINISHED, RUNNING
from sparkscore.sources import files
from sparkscore.sources.tables import part_path, read_part, read_table, write_part


def active(spark: SparkSession, registry_dir: str, table_name: str) -> DataFrame:
    """Return the ``experiments`` or ``runs`` whose ``lifecycle_stage`` is exactly ``active``."""
    return (
        read_table(spark, registry_dir, table_name)
        .filter("lifecycle_stage = 'active'")
        .drop("lifecycle_stage")
    )


def finished_runs_with_metric(
    runs_df: DataFrame, metrics_df: DataFrame, metric: str
) -> DataFrame:
    """Return finished runs joined to their final value of ``metric``, keeping only finite values."""
    final_metrics_df = final_values(metrics_df, [metric]).filter(is_finite(metric))
    return runs_df.filter(f"status = {FINISHED}").join(final_metrics_df, "run_id")


def _digest(*key_parts: object) -> str:
    return hashlib.md5(
        json.dumps(key_parts, sort_keys=True).encode(), usedforsecurity=False
    ).hexdigest()


def _now_ms() -> int:
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class RunRecord:
    """A handle to a single run in the registry."""

    spark: SparkSession
    folder: str
    experiment_id: int
    run_id: str
    run_name: str

    def artifact(self, name: str) -> str:
        """Return the path of the run artifact ``name``."""
        return f"{self.folder}/artifacts/{self.experiment_id}/{self.run_id}/{name}"

    def log_metrics(self, step: int, metrics: Mapping[str, float | None]) -> None:
        """Append one step's values to the metric log. ``None`` is logged as NaN."""
        ts_ms = _now_ms()
        values = {
            name: math.nan if value is None else value
            for name, value in metrics.items()
        }
        rows = [
            (self.run_id, name, ts_ms, value, step) for name, value in values.items()
        ]
        write_part(
            self.spark, self.folder, "run_metrics", f"{self.run_id}-{step:05d}", rows
        )

    def end(self, status: int) -> None:
        """Set the final status and end time if the run is still running."""
        (run,) = read_part(self.spark, self.folder, "runs", self.run_id)
        if run["status"] == RUNNING:
            run |= {"status": status, "end_ms": _now_ms()}
            write_part(
                self.spark, self.folder, "runs", self.run_id, [tuple(run.values())]
            )


def start_run(
    spark: SparkSession,
    registry_dir: str,
    experiment: str,
    run_name: str,
    params: Mapping[str, str],
) -> RunRecord:
    """Register a run, creating its experiment if it does not exist.

    The run ID is a hash of the names and parameters, so restarting the same run returns the existing entry.
    """
    experiment_id = int(_digest(experiment)[:12], 16)
    if not files.exists(
        spark, part_path(registry_dir, "experiments", str(experiment_id))
    ):
        row = (
            experiment_id,
            experiment,
            f"{registry_dir}/artifacts/{experiment_id}",
            "active",
        )
        write_part(spark, registry_dir, "experiments", str(experiment_id), [row])

    run_id = _digest(experiment, run_name, params)
    if not files.exists(spark, part_path(registry_dir, "runs", run_id)):
        write_part(
            spark,
            registry_dir,
            "run_params",
            run_id,
            [(run_id, *param) for param in params.items()],
        )
        row = (
            run_id,
            experiment_id,
            run_name,
            _now_ms(),
            None,
            RUNNING,
            "active",
            None,
        )
        write_part(spark, registry_dir, "runs", run_id, [row])
    return RunRecord(spark, registry_dir, experiment_id, run_id, run_name)
