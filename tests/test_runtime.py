"""Tests for shared storage that survives executor loss, concurrent actions and session config overrides."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from types import SimpleNamespace

import pytest

from sparkscore.runtime import (
    MAX_ARROW_BATCH_BYTES,
    run_concurrently,
    materialize_to_parquet,
    session_setting,
    get_shared_folder,
)


@dataclass
class FakeContext:
    master: str
    folder: str | None = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, root):
        self.folder = f"{root}/application"


def test_configured_checkpoint_dir_takes_precedence():
    context = FakeContext("yarn", "file:/elsewhere/application")
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://cluster/scratch"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs://cluster/scratch/application"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=FakeContext(master)))


def test_materialized_tables_are_written_to_shared_folder(spark):
    app_dir_name = get_shared_folder(spark).rpartition("/")[2]
    assert all(
        f"/{app_dir_name}/" in path
        for path in materialize_to_parquet(spark.range(3)).inputFiles()
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, *[spark.range(n).count for n in range(10)]) == list(
        range(10)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(MAX_ARROW_BATCH_BYTES)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_setting(spark, MAX_ARROW_BATCH_BYTES, "1000"))
        second.enter_context(session_setting(spark, MAX_ARROW_BATCH_BYTES, "2000"))
        first.close()
        assert spark.conf.get(MAX_ARROW_BATCH_BYTES) == "2000"
    assert spark.conf.get(MAX_ARROW_BATCH_BYTES) == original_value
