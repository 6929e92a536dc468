"""Test the error bounds of approximate jobs, including on ties, tightly clustered scores and class imbalance."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sparkscore.operators import approx_correlation, approx_curves
from sparkscore.operators.splitting import add_hash_split
from sparkscore.plans import exploration, holdout, preparation
from tests import awkward_tables
from tests.helpers import assert_same_rows, defined


@pytest.fixture(scope="module")
def large_runs(spark, tmp_path_factory) -> str:
    """Write runs that exceed the sketch size across several Parquet files and return the dataset directory."""
    rng, n = np.random.default_rng(2), 60_000
    base_scores = rng.random(n)
    runs = {
        "smooth": (base_scores, base_scores),
        "crowded": (1 - 1e-11 * (1 - base_scores), base_scores),
        "tied": (np.round(base_scores**4, 1), base_scores),
        "rare": (base_scores, 0.3 * (base_scores > 0.998)),
        "just_above_a_sketch": (base_scores[:2600], base_scores[:2600]),
    }
    rows = [
        (run_id, "valid", row_id, int(label), score)
        for run_id, (scores, positive_probs) in runs.items()
        for row_id, (score, label) in enumerate(
            zip(scores.tolist(), rng.random(len(scores)) < positive_probs)
        )
    ]
    folder = tmp_path_factory.mktemp("large_runs")
    for part in range(3):
        awkward_tables.write_file(
            folder / f"holdout_scores.parquet/{part}.parquet",
            "holdout_scores",
            rows[part::3],
        )
    return str(folder)


def check_auc(spark, folder):
    assert_same_rows(
        holdout.approx_roc_auc(spark, folder),
        defined("roc_auc", folder),
        tolerance=0.001,
    )


def check_curve(spark, folder):
    exact_pdf = (
        defined("score_thresholds", folder)
        .to_pandas()
        .query("split == 'valid' and n_pos > 0 and n_neg > 0")
    )
    approx_pdf = (
        holdout.approx_roc_curve(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("fpr_pct")
    )
    count_cols = ["run_id", "n_pos", "n_neg"]
    assert set(approx_pdf[count_cols].itertuples(index=False)) == set(
        exact_pdf[count_cols].itertuples(index=False)
    )
    for run_id, curve in approx_pdf.groupby("run_id"):
        assert list(curve.fpr_pct) == list(range(101))
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        points = exact_pdf[exact_pdf.run_id == run_id]
        fpr = np.append(points.fp / points.n_neg, 0)
        tpr = np.append(points.tp / points.n_pos, 0)
        for target_fpr, approx_tpr in zip(curve.fpr_pct / 100, curve.tpr):
            assert approx_tpr >= tpr[fpr <= max(target_fpr - 0.002, 0)].max() - 0.002
            assert approx_tpr <= tpr[fpr <= target_fpr + 0.002].max() + 0.002


def check_threshold(spark, folder):
    best_f1 = defined("best_f1_threshold", folder).to_pandas().set_index("run_id").f1
    scores_pdf = (
        defined("labelled_scores", folder).to_pandas().query("split == 'valid'")
    )
    rows = holdout.approx_best_f1_threshold(spark, folder).collect()
    assert sorted(row.run_id for row in rows) == sorted(best_f1.index)
    for run_id, n, threshold, f1 in rows:
        run_pdf = scores_pdf[scores_pdf.run_id == run_id]
        y_pred = run_pdf.y_prob >= threshold
        assert n == len(run_pdf) and 0 <= threshold <= 1
        assert f1 == pytest.approx(
            2
            * run_pdf.y_true[y_pred].sum()
            / max(y_pred.sum() + run_pdf.y_true.sum(), 1)
        )
        assert f1 >= best_f1[run_id] - 0.005


CURVE_CHECKS = [check_auc, check_curve, check_threshold]


@pytest.mark.parametrize("check", CURVE_CHECKS)
def test_curve_error_bounds(spark, dataset, check):
    check(spark, dataset)


@pytest.mark.parametrize("check", CURVE_CHECKS)
def test_curve_error_bounds_with_multi_stage_sketch_merge(
    spark, large_runs, monkeypatch, check
):
    monkeypatch.setattr(approx_curves, "SKETCHES_PER_MERGE", 2)
    check(spark, large_runs)


def test_approx_percentile_rank_error_bounds(spark, dataset):
    applicants_pdf = pd.read_parquet(f"{dataset}/applicants_train.parquet")
    estimates = exploration.approx_percentiles(spark, dataset).collect()
    assert len(estimates) == 50
    for feature, pct, n_values, estimate in estimates:
        values = applicants_pdf[feature].dropna()
        assert n_values == len(values) and (estimate is None) == values.empty
        if n_values:
            assert (values < estimate).sum() <= (pct / 100 + 0.001) * n_values + 1
            assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n_values - 1


def test_approx_spearman_error_bounds(spark, dataset):
    assert_same_rows(
        exploration.approx_spearman_matrix(spark, dataset),
        defined("spearman_matrix", dataset),
        0.005,
    )


def test_approx_spearman_is_exact_when_complete_pairs_fall_in_one_bucket(spark):
    x = np.arange(30_000.0)
    y = np.full(30_000, np.nan)
    y[15_001:15_007] = [3, 1, 2, 6, 5, 4]
    df = spark.createDataFrame(pa.table({"id": x, "x": x, "y": y}))
    matrix = approx_correlation.approx_spearman(df, ["x", "y"], "id")
    assert matrix.cell("x", "y") == (6, pytest.approx(0.6))


def test_hash_split_preserves_validation_fraction_in_each_subgroup(spark, dataset):
    splits_pdf = (
        preparation.approx_stratified_split(spark, dataset).toArrow().to_pandas()
    )
    cleaned_pdf = (
        defined("clean_applicants", dataset).to_pandas().query("dataset == 'train'")
    )
    joined_pdf = splits_pdf.merge(cleaned_pdf[["row_id", "target", "sex"]])
    assert len(joined_pdf) == len(splits_pdf) == len(cleaned_pdf)
    for key in (
        joined_pdf.target,
        joined_pdf.sex,
        joined_pdf.row_id.rank() > len(joined_pdf) / 2,
    ):
        for _, group in joined_pdf.groupby(key):
            assert (
                abs((group.split == "valid").sum() - 0.2 * len(group))
                <= 2 * len(group) ** 0.5 + 1
            )


def test_hash_split_is_stable_when_rows_are_added(spark):
    extended_df = add_hash_split(
        spark.range(900).toDF("row_id").repartition(5), seed=42
    )
    assert_same_rows(
        extended_df.where("row_id < 300"),
        add_hash_split(spark.range(300).toDF("row_id"), seed=42).toArrow(),
    )
