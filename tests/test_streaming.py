"""Tests that streaming results match batch results regardless of batching, ordering, duplicates or restarts."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pytest

from sparkscore.cli import jobs
from sparkscore.plans import tracking
from sparkscore.runtime import get_shared_folder
from sparkscore.sources.tables import FILES_PER_BATCH
from sparkscore.streaming import monitoring, releases, requests, running
from tests import awkward_tables, brute_force
from tests.awkward_tables import MONTH_END, ROWS
from tests.helpers import DEFINITIONS, assert_same_rows, defined, settings

STREAMED_TABLES = {
    "stream_score_requests": "score_requests",
    "stream_running_kpis": "score_requests",
    "stream_hourly_decisions": "score_requests",
    "stream_upload_scoring": "upload_files",
    "stream_scaler_fit": "applicants_train",
    "stream_latest_metrics": "run_metrics",
    "stream_early_stop": "run_metrics",
}


class Inbox:
    """A data directory that simulates a streaming source by appending files to one table."""

    def __init__(self, tmp_path, table: str):
        self.table, self.out = table, tmp_path / "out"
        self.data = awkward_tables.write(
            tmp_path / "data", {name: ROWS[name] for name in ROWS if name != table}
        )
        self._folder = tmp_path / "data" / f"{table}.parquet"

    def deliver(self, rows: list[tuple]) -> None:
        awkward_tables.write_file(
            self._folder / f"{len(list(self._folder.glob('*')))}.parquet",
            self.table,
            rows,
        )

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        (commits_dir,) = self.out.glob("streams/*/progress/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def feed_in_increments(self, spark, job):
        rows = random.Random(0).sample(ROWS[self.table], len(ROWS[self.table]))
        with settings(
            spark, {FILES_PER_BATCH: "1", "spark.sql.shuffle.partitions": "2"}
        ):
            self.deliver(rows[::2])
            job(spark, self.data, self.out)
            self.forget_last_commit()
            self.deliver(rows[1::2])
            return job(spark, self.data, self.out)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_incremental_input_with_replay_matches_batch_result(
    spark, awkward, tmp_path, name, table
):
    expected = (
        defined(name, awkward)
        if name in DEFINITIONS
        else getattr(brute_force, name)(awkward)
    )
    assert_same_rows(
        Inbox(tmp_path, table).feed_in_increments(spark, jobs()[name]), expected
    )


def test_requests_are_logged_exactly_once_with_append_timestamp(
    spark, awkward, tmp_path
):
    start_time = datetime.now(UTC).replace(microsecond=0)
    log_df = Inbox(tmp_path, "score_requests").feed_in_increments(
        spark, requests.stream_inference_log
    )
    assert_same_rows(
        log_df.drop("logged_at"),
        brute_force.append_inference_log(awkward).drop(columns="logged_at"),
    )
    timestamps = set(log_df.toArrow()["logged_at"].to_pylist())
    assert len(timestamps) <= 2 and all(
        ts >= start_time and not ts.microsecond for ts in timestamps
    )


def test_restarted_stream_keeps_original_model(spark, awkward, tmp_path):
    inbox = Inbox(tmp_path, "score_requests")
    inbox.deliver([])
    requests.stream_score_requests(spark, inbox.data, inbox.out)
    inbox.deliver(ROWS["score_requests"])
    scores_df = requests.stream_score_requests(
        spark, inbox.data, inbox.out, bundle="compact"
    )
    assert_same_rows(scores_df, brute_force.stream_score_requests(awkward))


def test_small_aggregate_limits_state_partitions_and_restores_session_config(
    spark, awkward, tmp_path
):
    monitoring.stream_scaler_fit(spark, awkward, tmp_path)
    assert (
        len(list(tmp_path.glob("streams/*/progress/state/0/[0-9]*")))
        == running.SMALL_STATE_PARTITIONS
    )
    assert spark.conf.get(running.SHUFFLE_PARTITIONS) == "8"


def test_corrected_loss_retracts_early_stop(spark, tmp_path):
    inbox = Inbox(tmp_path, "run_metrics")
    inbox.deliver([("r1", "val_loss", 10, 0.5, step) for step in (1, 2, 3)])
    assert tuple(
        monitoring.stream_early_stop(spark, inbox.data, inbox.out).first()
    ) == ("r1", 2, 1, 0.5, 3, True)
    inbox.deliver([("r1", "val_loss", 20, 0.4, 2), ("r1", "val_loss", 5, 0.1, 3)])
    (result,) = monitoring.stream_early_stop(spark, inbox.data, inbox.out).collect()
    assert tuple(result) == ("r1", 2, 2, 0.4, None, False)


def test_micro_batches_clean_up_temp_files(spark, awkward, tmp_path):
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    monitoring.stream_early_stop(spark, awkward, tmp_path)
    assert set(shared_dir.iterdir()) <= existing_paths


def test_stream_reads_metrics_added_by_merge(spark, tmp_path):
    inbox = Inbox(tmp_path, "run_metrics")
    inbox.deliver(ROWS["run_metrics"])
    monitoring.stream_latest_metrics(spark, inbox.data, inbox.out)
    merged_df = tracking.merge_metric_history(spark, inbox.data, inbox.data)
    expected = merged_df.selectExpr(
        "run_id", "metric", "last_step AS step", "last_value AS metric_value"
    ).toArrow()
    latest_df = monitoring.stream_latest_metrics(spark, inbox.data, inbox.out)
    assert_same_rows(latest_df.select(*expected.column_names), expected)


def test_new_release_scores_only_unprocessed_requests_since_publish_time(
    spark, awkward, tmp_path
):
    inbox = Inbox(tmp_path, "score_requests")
    publish_time = MONTH_END + timedelta(days=1)
    inbox.deliver(ROWS["score_requests"][:100])
    releases.stream_model_reload(spark, inbox.data, inbox.out)
    inbox.forget_last_commit()
    releases.publish_release(
        spark, inbox.data, inbox.out, bundle="compact", at=publish_time.isoformat()
    )
    inbox.deliver(ROWS["score_requests"])
    log_df = releases.stream_model_reload(spark, inbox.data, inbox.out)

    switched = sorted(
        {
            row[0]
            for row in ROWS["score_requests"]
            if row[0] >= 100 and row[4] >= publish_time
        }
    )
    original_model_scores = brute_force.score_service_requests(awkward).query(
        "request_id not in @switched"
    )
    assert_same_rows(
        log_df.where("release_id IS NULL").select(*original_model_scores),
        original_model_scores,
    )
    new_rows = log_df.where("release_id = 1").orderBy("request_id").collect()
    assert (
        [(row.request_id, row.threshold) for row in new_rows]
        == [(request_id, 0.5) for request_id in switched]
        != []
    )


def test_requests_are_scored_by_latest_valid_release_as_of_arrival(spark, sample):
    log = (
        releases.stream_model_reload(spark, sample)
        .toArrow()
        .to_pandas()
        .set_index("request_id")
    )
    bundles = pd.read_parquet(f"{sample}/model_bundles.parquet")
    models = defined("resolve_bundle_settings", sample).to_pandas().merge(bundles)
    valid_releases = pd.read_parquet(f"{sample}/releases.parquet").merge(
        models.query("width_ok")
    )
    valid_releases = valid_releases.sort_values(["published_at", "release_id"])
    raw_requests = pd.read_parquet(f"{sample}/score_requests.parquet")
    deduped = raw_requests.drop_duplicates("request_id").sort_values("arrived_at")
    expected = pd.merge_asof(
        deduped, valid_releases, left_on="arrived_at", right_on="published_at"
    ).set_index("request_id")
    assert (
        log.release_id.fillna(0)
        .sort_index()
        .equals(expected.release_id.fillna(0).sort_index())
    )

    fitted = defined("fit_service_scaler", sample).to_pylist()
    for release_id, rows in expected.groupby("release_id"):
        release = valid_releases.set_index("release_id").loc[release_id]
        scaler = {
            entry["feature"]: entry
            for entry in [*fitted, *([] if release.scaler is None else release.scaler)]
        }
        inputs = rows.assign(sex_num=1.0 * (rows.sex == "male")).reindex(
            columns=release.features.split(",")
        )
        inputs = inputs.where(np.isfinite(inputs), 0.0)
        for feature in set(inputs) & set(scaler):
            inputs[feature] = (inputs[feature] - scaler[feature]["mean"]) / scaler[
                feature
            ]["scale"]
        layers = [
            layer | {"weights": list(layer["weights"])} for layer in release.layers
        ]
        probabilities = brute_force.sigmoid(brute_force.forward(layers, inputs))
        np.testing.assert_allclose(
            log.prob_default[rows.index], probabilities, atol=1e-9
        )
        assert set(log.threshold[rows.index]) == {release.threshold}
