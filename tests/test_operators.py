"""Tests for distributed operators against NumPy and pandas, using inputs that trigger the large-scale code paths."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id
from sparkscore.operators import quantiles, splitting
from sparkscore.operators.cleaning import clean_table, fit_cleaning
from sparkscore.operators.correlation import pearson, spearman
from sparkscore.operators.curves import ScoreRanking, area_under_roc, as_outcomes
from sparkscore.operators.joins import BROADCAST_BYTES_KEY, salted_join
from sparkscore.operators.ordering import MAX_SLICE_ROWS_KEY, SLICE_COLUMN, GroupOrder
from sparkscore.operators.preprocessing import Preprocessing, fit_scaler
from sparkscore.operators.profiling import density, histogram
from sparkscore.operators.ranks import ValueRanks
from sparkscore.operators.replay import replay_early_stop, replay_plateau
from sparkscore.runtime import create_local_dataframe
from sparkscore.schema import TABLE_SCHEMAS
from sparkscore.sources.tables import read_applicants
from tests import brute_force
from tests.helpers import assert_same_rows, settings


@pytest.fixture
def rng():
    return np.random.default_rng(11)


def test_percentiles_match_numpy_after_many_refinements(spark, rng, monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL_BUCKET", 4)
    monkeypatch.setattr(quantiles, "SUB_BUCKETS", 16)
    columns = {
        "crowded": 1 + rng.random(3000) * 1e-12,
        "far_flung": rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-320, 300, 3000),
        "tied": np.where(rng.random(3000) < 0.9, 0.0, rng.normal(size=3000)),
        "gappy": np.where(rng.random(3000) < 0.5, np.nan, rng.normal(size=3000)),
    }
    df = spark.createDataFrame(pa.table({**columns, "void": np.full(3000, np.nan)}))
    probabilities = (0.0, 0.01, 0.25, 0.5, 0.99, 1.0)
    actual = quantiles.exact_percentiles(df, df.columns, probabilities)
    assert actual.pop("void") == [None] * 6
    for name, values in columns.items():
        tolerance = 1e-15 if name == "crowded" else 1e-9
        np.testing.assert_allclose(
            actual[name], np.nanquantile(values, probabilities), rtol=tolerance
        )


def test_stratified_split_finds_exact_cutoff_after_many_refinements(spark, monkeypatch):
    monkeypatch.setattr(splitting, "FEW_ROWS", 1)
    monkeypatch.setattr(splitting, "MORE_DIGITS", 1)
    df = spark.range(5000).selectExpr(
        "id AS row_id", "IF(id < 2, 2, int(id % 9 = 0)) AS target"
    )
    splits_pdf = splitting.fit_stratified_split(df).apply(df).toArrow().to_pandas()
    splits_pdf["digest"] = [
        hashlib.md5(f"{row_id}:split".encode()).hexdigest()
        for row_id in splits_pdf.row_id
    ]
    for _, stratum in splits_pdf.sort_values("digest").groupby("target"):
        n_valid = math.floor(0.2 * len(stratum) + 0.5)
        assert list(stratum.split) == ["valid"] * n_valid + ["train"] * (
            len(stratum) - n_valid
        )


def test_skewed_group_is_split_and_window_results_span_slices(
    spark, rng, like_a_cluster
):
    groups = rng.choice(["hot", "hot", "hot", "a", "b", None], 4000)
    pdf = pd.DataFrame(
        {"g": groups, "at": rng.permutation(4000), "n": rng.integers(1, 9, 4000)}
    )
    order = GroupOrder(["g"], [-col("at")])
    sliced_df = order.cut(spark.createDataFrame(pa.Table.from_pandas(pdf)))
    result_df = order.accumulate(
        sliced_df, {"running": "n"}, {"total": "n"}, {"next": "n"}, {"previous": "n"}
    )

    sorted_pdf = pdf.sort_values("at", ascending=False)
    by_group = sorted_pdf.groupby("g", dropna=False).n
    expected = sorted_pdf.assign(
        running=by_group.cumsum(), total=by_group.transform("sum")
    )
    expected = expected.assign(next=by_group.shift(-1), previous=by_group.shift(1))
    assert_same_rows(result_df.drop(SLICE_COLUMN), expected)
    assert (
        max(row["count"] for row in result_df.groupBy(SLICE_COLUMN).count().collect())
        < 800
    )


def test_slice_size_is_bounded_with_few_shuffle_partitions_and_hot_key(
    spark, like_a_cluster
):
    df = spark.range(0, 12_000, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, 0, id) AS at", "1 AS n"
    )
    with settings(
        spark, {MAX_SLICE_ROWS_KEY: "300", "spark.sql.shuffle.partitions": "2"}
    ):
        sliced_pdf = (
            GroupOrder([], ["at"])
            .cut_tally(df, ["n"], ties_may_stay=True)
            .toArrow()
            .to_pandas()
        )
    assert sliced_pdf.n.sum() == 12_000
    assert sliced_pdf.groupby(SLICE_COLUMN).size().max() < 600


@pytest.mark.parametrize("copies", [1, 3])
def test_roc_auc_is_exact_when_scores_are_aggregated_per_batch(
    spark, rng, like_a_cluster, copies
):
    scores = np.tile([*rng.normal(size=900).round(3), 0.0, -0.0, *[0.25] * 98], copies)
    runs = np.tile(rng.choice(["a", None], 1000), copies)
    pdf = pd.DataFrame(
        {
            "run": runs,
            "y_prob": scores,
            "y_true": 1 * (scores > rng.normal(size=len(scores))),
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(3)
    baseline_best_f1 = ScoreRanking(df, ["run"]).best_f1().toArrow()
    with settings(
        spark,
        {
            MAX_SLICE_ROWS_KEY: "100",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    ):
        auc_by_run = {
            row.run: row.roc_auc
            for row in area_under_roc(as_outcomes(df), ["run"]).collect()
        }
        assert_same_rows(ScoreRanking(df, ["run"]).best_f1(), baseline_best_f1)
    groups = {"a": pdf[pdf.run == "a"], None: pdf[pdf.run.isna()]}
    expected = {
        run: brute_force.auc(run_pdf.y_true, run_pdf.y_prob)
        for run, run_pdf in groups.items()
    }
    assert auc_by_run == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, like_a_cluster, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(0, 50, 3).selectExpr("id AS key", "id * 10 AS value")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how, salt_by="id"),
        df.join(lookup_df, "key", how).toArrow(),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, like_a_cluster, hot_key
):
    df = spark.range(4000).selectExpr("id", f"IF(id % 10 = 0, id, {hot_key}) AS key")
    joined_df = salted_join(
        df, spark.range(4000).selectExpr("id AS key"), ["key"], "left", salt_by="id"
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_pearson_handles_large_offset_and_constant_columns(spark, rng):
    noise = rng.normal(size=(2, 5000))
    pdf = pd.DataFrame({"x": 1e9 + noise[0], "y": noise.sum(0), "flat": 0.1})
    pdf.loc[::7, "y"] = None
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        matrix = pearson(
            spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(7), list(pdf)
        )
    assert matrix.cell("y", "x") == (
        pdf.y.count(),
        pytest.approx((pdf.x - 1e9).corr(pdf.y), abs=1e-8),
    )
    assert matrix.corr("x", "flat") is matrix.corr("flat", "flat") is None


def test_spearman_recomputes_ranks_on_pairwise_complete_rows(spark):
    df = create_local_dataframe(
        spark,
        zip(range(6), [1, 2, None, None, 5, 3], [9, 1, 5, 6, 7, 10]),
        "id int, a int, b int",
    )
    assert spearman(df, ["a", "b"], "id").cell("a", "b") == (
        4,
        pytest.approx(0.0, abs=1e-12),
    )


def test_ranks_match_pandas_when_some_columns_exceed_broadcast_limit(spark, rng):
    pdf = pd.DataFrame(
        {"few": rng.integers(0, 4, 900) * 1.0, "many": rng.normal(size=900).round(2)}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(whole=rng.integers(0, 9, 900))
    df = spark.createDataFrame(pa.Table.from_pandas(pdf.reset_index()))
    with settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        ranks = ValueRanks(df, list(pdf))
        matrix = spearman(df, list(pdf), "index")
    assert ranks.large == ["many"]
    joined_df = ranks.join_all(df, "index").selectExpr(
        "index", *[f"{name}_ranks.overall AS {name}" for name in pdf]
    )
    assert_same_rows(joined_df, pdf.rank().reset_index())
    assert_same_rows(
        matrix.wide(spark), pdf.corr("spearman").reset_index(names="row_col")
    )


def test_scaler_uses_unit_scale_for_constant_column_across_partitions(spark):
    df = spark.range(0, 1003, numPartitions=7).selectExpr(
        "0.1D AS flat", "double(id % 2) AS coin"
    )
    constant_rule, binary_rule = fit_scaler(
        df, Preprocessing.identity(df.columns)
    ).rules
    assert constant_rule.scale == 1
    assert binary_rule.scale == pytest.approx(np.std(np.arange(1003) % 2))


def test_cleaning_is_idempotent(spark, awkward):
    raw_df = read_applicants(spark, awkward, "train")
    cleaned_df = clean_table(raw_df, fit_cleaning(raw_df), "train")
    assert_same_rows(
        clean_table(cleaned_df, fit_cleaning(cleaned_df), "train"),
        cleaned_df.toArrow(),
        tolerance=0,
    )


def test_constant_column_has_histogram_but_no_density(spark):
    df = spark.range(9).selectExpr("40 AS age")
    assert [
        tuple(row)
        for row in histogram(df, "age").where("n > 0").select("bin_no", "n").collect()
    ] == [(15, 9)]
    assert density(df, "age").isEmpty()


def test_classification_metrics_match_known_confusion_matrix(spark):
    counts = [(1, 0.9, 1359), (0, 0.9, 3788), (1, 0.1, 646), (0, 0.1, 24207)]
    counts_df = create_local_dataframe(
        spark, counts, "y_true int, y_prob double, n int"
    )
    scored_df = counts_df.selectExpr("*", "'valid' AS split", "explode(sequence(1, n))")
    metrics = ScoreRanking(scored_df, ["split"]).quality({"half": 0.5}).first()
    assert (metrics.n, metrics.accuracy) == (30000, 0.8522)
    assert (metrics.precision, metrics.recall, metrics.f1) == pytest.approx(
        (0.26404, 0.67781, 0.38003), abs=5e-6
    )


# Validation losses (rounded to four decimals) from a recorded run with the production configuration, and the
# number of epochs that run spent at each learning rate (0.1, 0.05, 0.025, ...).
RECORDED_LOSSES = """
16.4358 46.6077 2.1293 618.3454 63.6239 48.3305 24.0090 2.4554 9.7311 2.3130 1.1104 7.0614 1.7789 2.0943
1.6632 1.0316 1.0362 1.3795 1.1514 1.1563 1.8214 1.1271 1.2499 1.4743 0.9847 0.9816 1.2253 1.1070
1.0763 1.0732 1.0045 1.3113 1.0759 1.1072 1.1653 1.0933 1.0418 1.1263 1.0073 1.0436 1.0212
"""
RECORDED_EPOCHS_PER_RATE = (5, 3, 5, 5, 3, 7, 3, 3, 3, 3, 1)


def test_early_stop_and_plateau_replays_match_recorded_run(spark):
    loss_rows = [
        ("run", step, float(loss))
        for step, loss in enumerate(RECORDED_LOSSES.split(), 1)
    ]
    losses_df = create_local_dataframe(
        spark, loss_rows, "run_id string, step int, val_loss double"
    )
    params_df = create_local_dataframe(
        spark, [("run", "learning_rate", "0.1")], TABLE_SCHEMAS["run_params"]
    )
    early_stop = replay_early_stop(losses_df, params_df).first()
    assert (early_stop.best_step, early_stop.best_loss, early_stop.stop_step) == (
        26,
        0.9816,
        41,
    )
    expected_lrs = [
        0.1 / 2**n_decays
        for n_decays, n_epochs in enumerate(RECORDED_EPOCHS_PER_RATE)
        for _ in range(n_epochs)
    ]
    assert [
        row.lr for row in replay_plateau(losses_df, params_df).orderBy("step").collect()
    ] == expected_lrs
