"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from sparkscore.cli import jobs
from sparkscore.sources.outputs import Outputs


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(job_name: str, **options) -> str:
        jobs()[job_name](spark, awkward, **options).explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
        )
        return plan

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{operator}", plan, re.MULTILINE))


def test_prepare_features_uses_single_scan_without_shuffle(plan_of):
    plan = plan_of("prepare_features")
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 0)


def test_roc_auc_prunes_scan_and_shuffles_scores_at_most_twice(plan_of, like_a_cluster):
    plan = plan_of("roc_auc")
    assert (
        "In(y_true, [0,1])" in plan
        and "row_id" not in re.search("ReadSchema: .*", plan)[0]
    )
    # Nodes are listed bottom-up from the scan. After the first window, only one row per slice and run remains.
    assert (
        count("Scan", plan),
        count("Exchange", re.split(r"\n\(\d+\) Window", plan)[0]),
    ) == (1, 2)


@pytest.mark.parametrize(
    "name", ["score_service_requests", "champion_challenger", "train_serve_skew"]
)
def test_inference_uses_single_arrow_eval_without_join(plan_of, name):
    plan = plan_of(name)
    assert (
        count("Scan", plan),
        count("ArrowEvalPython", plan),
        count("Join", plan),
    ) == (1, 1, 0)
    assert not count("SortAggregate", plan)


def test_recent_runs_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 30, Partial", plan_of("list_recent_runs"))


def test_recent_runs_with_large_limit_ranks_salted_partitions_first(plan_of):
    first_shuffle_keys = re.search(
        r"hashpartitioning\((.*)\)", plan_of("list_recent_runs", top=2000)
    )[1]
    assert first_shuffle_keys.count("#") == 2


def test_runs_are_filtered_before_metric_aggregation(plan_of, monkeypatch):
    monkeypatch.setattr(Outputs, "table", lambda self, name, rows: rows)
    for job_name in ("learning_curves", "production_runs"):
        nodes = re.findall(
            r"^\(\d+\) (\w+)|^Join type: (LeftSemi)", plan_of(job_name), re.MULTILINE
        )
        assert nodes.index(("", "LeftSemi")) < nodes.index(("SortAggregate", ""))


def test_metric_filter_is_pushed_down(plan_of):
    assert re.search(r"PushedFilters: \[In\(metric,", plan_of("overfit_gap"))
