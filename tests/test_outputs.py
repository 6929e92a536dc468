"""Tests for batch job side outputs, rerun behavior and error handling."""

from __future__ import annotations

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparkscore.operators.preprocessing import Preprocessing
from sparkscore.plans import (
    exploration,
    ingestion,
    preparation,
    promotion,
    registry,
    saved_models,
    service,
    tracking,
    uploads,
)
from sparkscore.schema import FEATURES, FINISHED
from sparkscore.sources.logs import request_log, upload_log
from sparkscore.sources.registry import start_run
from sparkscore.sources.tables import read_applicants, read_table
from tests import awkward_tables, brute_force
from tests.awkward_tables import ROWS
from tests.helpers import assert_same_rows, defined, read_json, read_report


def copy_tables(
    tmp_path, *table_names: str, without: dict[str, list[str]] | None = None
) -> str:
    """Write only the named tables to a data directory, dropping the columns listed in `without`."""
    data_dir = awkward_tables.write(
        tmp_path / "data", {name: ROWS[name] for name in table_names}
    )
    for name, columns in (without or {}).items():
        path = f"{data_dir}/{name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(columns), path)
    return data_dir


def test_every_extract_line_is_loaded_or_quarantined(spark, awkward, tmp_path):
    for _ in range(2):
        ingestion.ingest_applicant_csv(spark, awkward, tmp_path)
    valid, invalid = (
        pd.read_parquet(tmp_path / f"{name}.parquet")
        for name in ("applicants", "quarantine")
    )
    lines = {
        (name, num): text
        for name, num, _, text in ROWS["applicant_lines"]
        if num > 1 and text.strip(" \r")
    }
    assert sorted(
        [*zip(valid.file_name, valid.line_no), *zip(invalid.file_name, invalid.line_no)]
    ) == sorted(lines)
    assert all(
        lines[row.file_name, row.line_no] == row.line_text
        for row in invalid.itertuples()
    )
    assert {
        "row_id is not an integer",
        "target is not 0 or 1",
        "util is not a number",
    } < set(invalid.reason)


def test_extract_upsert_is_idempotent(spark, awkward, tmp_path):
    first_df = ingestion.upsert_applicant_extracts(spark, awkward, tmp_path)
    rerun_df = ingestion.upsert_applicant_extracts(spark, awkward, tmp_path)
    assert_same_rows(
        rerun_df.where("outcome = 'unchanged'").drop("outcome"),
        first_df.drop("outcome").toArrow(),
    )
    assert (
        read_applicants(spark, str(tmp_path), "train").count()
        == len(ROWS["applicants_train"]) + 2
    )


def test_profile_reports(spark, tmp_path):
    data_dir = copy_tables(
        tmp_path,
        "applicants_train",
        "applicants_test",
        without={"applicants_test": ["target"]},
    )
    assert exploration.profile_applicants(spark, data_dir, tmp_path).count() == 22
    overview = read_json(tmp_path / "overview.json")
    assert (overview["train"]["n_rows"], overview["test"]["n_columns"]) == (600, 11)
    assert [row["row_id"] for row in overview["train"]["first_rows"]] == [
        -3,
        -2,
        -1,
        0,
        1,
    ]
    assert overview["only_in_train"] == ["target"]
    assert overview["common_columns"]["age"] == {"train": "bigint", "test": "bigint"}
    assert read_report(tmp_path / "label_counts.csv").n.sum() == 600
    expected_counts = {"age_histogram": 30, "age_density": 200, "pearson_matrix": 11}
    assert {
        name: len(read_report(tmp_path / f"{name}.csv")) for name in expected_counts
    } == expected_counts


def test_association_reports(spark, awkward, tmp_path):
    exploration.outlier_association_report(spark, awkward, tmp_path)
    for method in ("pearson", "spearman"):
        matrix = read_report(tmp_path / f"{method}_matrix.csv")
        assert list(matrix.row_col) == list(matrix.columns[1:]) == ["target", *FEATURES]
        expected = defined(f"{method}_matrix", awkward).drop_columns("n_pairs")
        assert_same_rows(
            expected, matrix.melt("row_col", var_name="col_col", value_name="corr")
        )
        abs_corr = (
            read_report(tmp_path / f"{method}_with_target.csv")
            .corr_with_target.abs()
            .round(12)
        )
        assert len(abs_corr) == 11 and abs_corr.fillna(-1).is_monotonic_decreasing
    assert list(pd.read_parquet(tmp_path / "applicants_with_sex.parquet"))[-2:] == [
        "sex",
        "sex_num",
    ]


def test_cleaning_skips_missing_columns_and_writes_csv(spark, tmp_path):
    table_names = ("applicants_train", "applicants_test")
    data_dir = copy_tables(
        tmp_path, *table_names, without=dict.fromkeys(table_names, ["income", "age"])
    )
    clean_df = preparation.clean_applicants(spark, data_dir, tmp_path, as_csv=True)
    assert_same_rows(
        clean_df.where("dataset = 'test'").drop("dataset"),
        read_report(tmp_path / "test_clean.csv"),
    )
    summary = read_json(tmp_path / "cleaning_summary.json")
    assert list(summary["medians"]) == ["dependents"]
    assert summary["cap_rules"]["util"] == {"mode": "upper", "limit": 1}
    assert summary["outputs"]["train"] == str(tmp_path / "train_clean.csv")


def test_scaled_features_align_with_labels_and_service_reuses_scaler(
    spark, awkward, tmp_path
):
    scaled_df = preparation.scale_applicants(spark, awkward, tmp_path)
    for split in ("train", "valid"):
        labels, features = (
            pd.read_parquet(tmp_path / f"{split}_{part}.parquet")
            for part in ("labels", "features")
        )
        assert list(features) == ["row_id", *FEATURES]
        assert_same_rows(
            scaled_df.where(f"split = '{split}'").drop("split"), labels.merge(features)
        )
    saved = read_json(tmp_path / "scaler.json")["scaler"]
    loaded = preparation.fit_service_scaler(
        spark, awkward, scaler_file=str(tmp_path / "scaler.json")
    ).collect()
    assert {
        row.feature: {"mean": row.mean, "scale": row.scale}
        for row in loaded
        if row.origin == "saved"
    } == saved


def test_service_scaler_falls_back_with_warning(spark, awkward, tmp_path, caplog):
    (tmp_path / "scaler.json").write_text('{"features": [')
    assert (
        preparation.fit_service_scaler(spark, awkward, str(tmp_path / "scaler.json"))
        .first()
        .origin
        == "fitted"
    )
    assert (
        preparation.fit_service_scaler(spark, str(tmp_path), str(tmp_path / "absent"))
        .first()
        .origin
        == "identity"
    )
    assert (
        "cannot use the saved scaler" in caplog.text
        and "scored unscaled" in caplog.text
    )


def test_feature_params_round_trip(spark, awkward, tmp_path):
    params_df = preparation.fit_feature_params(spark, awkward, tmp_path)
    meta = read_json(tmp_path / "preprocess_meta.json")
    assert (meta["features"], meta["random_state"], meta["test_size"]) == (
        list(FEATURES),
        42,
        0.2,
    )
    assert (
        Preprocessing.from_document(meta).to_frame(spark).collect()
        == params_df.collect()
    )


def test_preparation_error_lists_missing_columns(spark, tmp_path):
    data_dir = copy_tables(
        tmp_path, "applicants_train", without={"applicants_train": ["target", "age"]}
    )
    with pytest.raises(ValueError, match="target, age"):
        preparation.prepare_features(spark, data_dir)


def test_evaluation_outputs(spark, awkward, tmp_path):
    predictions = (
        saved_models.evaluate_validation(spark, awkward, tmp_path, prefix="x")
        .toArrow()
        .to_pandas()
    )
    actual = pd.DataFrame(read_json(tmp_path / "x_valid_metrics.json").values()).drop(
        columns="run_id"
    )
    expected = (
        brute_force.export_metrics(awkward)
        .query("split == 'valid'")
        .reset_index(drop=True)
    )
    pd.testing.assert_frame_equal(actual, expected)
    assert (
        len(pd.read_parquet(tmp_path / "x_valid_pr_points.parquet"))
        == predictions.y_prob.nunique() + 1
    )
    roc = pd.read_parquet(tmp_path / "x_valid_roc_points.parquet").sort_values(
        "point_no"
    )
    assert (roc.fpr.diff() * (roc.tpr + roc.tpr.shift()) / 2).sum() == pytest.approx(
        expected.roc_auc[0]
    )


@pytest.mark.parametrize(
    ("bundle", "message"),
    [
        ("too/narrow", "takes 10 inputs"),
        ("unknown", "Util"),
        ("bare_list", "no features"),
        ("absent", "no model"),
    ],
)
def test_evaluation_rejects_invalid_bundle(spark, awkward, bundle, message):
    with pytest.raises((ValueError, LookupError), match=message):
        saved_models.evaluate_validation(spark, awkward, bundle=bundle)


def test_export_skips_missing_test_table(spark, tmp_path):
    data_dir = copy_tables(tmp_path, "applicants_train", "model_bundles")
    assert (
        saved_models.export_predictions(spark, data_dir, tmp_path, threshold=0.6)
        .where("split = 'test'")
        .isEmpty()
    )
    assert not list(tmp_path.glob("export_test_*"))
    assert read_json(tmp_path / "export_valid_metrics.json")["threshold"] == 0.6
    assert read_json(tmp_path / "export_columns_used.json") == {
        "features": list(FEATURES)
    }


def test_export_writes_test_metrics_only_with_labels(spark, awkward, tmp_path):
    saved_models.export_predictions(spark, awkward, tmp_path, prefix="labelled")
    expected = (
        brute_force.export_metrics(awkward)
        .query("split == 'test'")
        .iloc[0, 2:]
        .to_dict()
    )
    actual = read_json(tmp_path / "labelled_test_metrics.json")
    assert {name: actual[name] for name in expected} == pytest.approx(expected)

    table_names = ("applicants_train", "applicants_test", "model_bundles")
    data_dir = copy_tables(
        tmp_path, *table_names, without={"applicants_test": ["target"]}
    )
    assert (
        saved_models.export_predictions(spark, data_dir, tmp_path)
        .where("y_true IS NULL")
        .count()
        == 150
    )
    assert not (tmp_path / "export_test_metrics.json").exists()


def test_export_clears_stale_test_outputs(spark, awkward, tmp_path):
    saved_models.export_predictions(spark, awkward, tmp_path)
    assert read_json(tmp_path / "export_test_metrics.json")["run_id"] == "r0"
    train_only_dir = copy_tables(tmp_path, "applicants_train", "model_bundles")
    saved_models.export_predictions(spark, train_only_dir, tmp_path, bundle="r5")
    assert read_json(tmp_path / "export_valid_metrics.json")["run_id"] == "r5"
    assert read_json(tmp_path / "export_test_metrics.json") == {}
    assert pd.read_parquet(tmp_path / "export_test_predictions.parquet").empty


def test_class_balance_handles_unlabeled_test_table(spark, tmp_path):
    data_dir = copy_tables(
        tmp_path,
        "applicants_train",
        "applicants_test",
        without={"applicants_test": ["target"]},
    )
    assert preparation.class_balance(spark, data_dir).where("split = 'test'").first()[
        1:4
    ] == (0, 0, 150)


def test_scoring_handles_many_bundles_and_large_networks(spark, tmp_path):
    meta = json.dumps({"features": ["age"], "log_cols": [], "winsor_caps": {}})
    networks = [
        awkward_tables.layers([1, 1500, 1400] if i == 0 else [1], "ReLU", False, i)
        for i in range(70)
    ]
    data_dir = copy_tables(tmp_path, "applicants_train", "applicants_test")
    bundles = [
        (f"net_{i}", None, None, None, meta, layers)
        for i, layers in enumerate(networks)
    ]
    awkward_tables.write(tmp_path / "data", {"model_bundles": bundles})
    assert_same_rows(
        saved_models.network_logits(spark, data_dir),
        brute_force.network_logits(data_dir),
    )


def test_service_columns_override_feature_order(spark, tmp_path):
    name, run_id, threshold, _, meta, layers = ROWS["model_bundles"][0]
    reversed_features = list(reversed(FEATURES))
    bundles = [
        (name, run_id, threshold, json.dumps(reversed_features), meta, layers),
        (
            "twin",
            run_id,
            threshold,
            None,
            json.dumps(json.loads(meta) | {"features": reversed_features}),
            layers,
        ),
    ]
    data_dir = copy_tables(tmp_path, "applicants_train", "score_requests")
    awkward_tables.write(tmp_path / "data", {"model_bundles": bundles})
    scores_df = service.score_service_requests(spark, data_dir, service_columns=True)
    assert_same_rows(
        scores_df, service.score_service_requests(spark, data_dir, "twin").toArrow()
    )


def test_evaluate_own_split_filters_by_run_id(spark, awkward, tmp_path):
    row = saved_models.evaluate_own_split(spark, awkward, tmp_path, run_id="r5").first()
    assert [path.name for path in tmp_path.glob("own_split_metrics/*")] == [
        "linear.json"
    ]
    assert (
        read_json(tmp_path / "own_split_metrics/linear.json")["roc_auc"] == row.roc_auc
    )
    with pytest.raises(LookupError, match="no model saved from a run 'r9'"):
        saved_models.evaluate_own_split(spark, awkward, run_id="r9")


def test_published_model_scores_identically_without_training_table(
    spark, awkward, tmp_path
):
    assert promotion.publish_best_run(spark, awkward, tmp_path).first().run_id == "r5"
    data_dir = copy_tables(tmp_path, "score_requests", "model_bundles")
    assert_same_rows(
        promotion.score_published(spark, data_dir, tmp_path),
        brute_force.serve_promoted_run(awkward),
    )
    assert request_log(spark, str(tmp_path / "inference_log")).read().count() == 400
    awkward_tables.write(
        tmp_path / "data", {"model_bundles": ROWS["model_bundles"][:2]}
    )
    with pytest.raises(LookupError, match="no model saved from a run 'r5'"):
        promotion.score_published(spark, data_dir, tmp_path)


def test_profiling_handles_arbitrary_schemas(spark, tmp_path):
    columns = {
        "a.b": [1, 2, 4],
        "`c` d": [0.5, float("inf"), 3.0],
        "row_col": [7, 7, 7],
        "note": ["x", None, "z"],
    }
    pd.DataFrame(columns).to_parquet(tmp_path / "odd.parquet")
    pd.DataFrame({"note": ["x"]}).to_parquet(tmp_path / "words.parquet")
    profile_df = exploration.profile_numeric_columns(
        spark, str(tmp_path), tmp_path, tables=("odd", "words")
    )
    assert_same_rows(
        profile_df, brute_force.profile_numeric_columns(str(tmp_path), ["odd"])
    )
    assert read_json(tmp_path / "odd_columns.json")["note"] == {
        "type": "string",
        "n_null": 1,
    }
    assert list(read_report(tmp_path / "odd_pearson_matrix.csv")) == [
        "row_col_",
        "a.b",
        "`c` d",
        "row_col",
    ]


def test_bundle_reports(spark, awkward, tmp_path):
    saved_models.network_logits(spark, awkward, tmp_path)
    unusable_bundles = {"too/narrow", "unknown", "trailing", "bare_list", "no_names"}
    assert set(read_json(tmp_path / "unusable_bundles.json")) == unusable_bundles
    saved_models.resolve_bundle_settings(spark, awkward, tmp_path)
    assert (tmp_path / "templates/leaky.csv").read_text() == 'b,"c,d"\n'
    assert len(list(tmp_path.glob("templates/*.csv"))) == len(ROWS["model_bundles"])


def test_inference_log_records_scored_forms_then_appends_only_new_requests(
    spark, awkward, tmp_path
):
    forms_df = service.score_form_requests(spark, awkward, tmp_path)
    log_df = request_log(spark, str(tmp_path / "inference_log")).read()
    assert_same_rows(
        log_df.select("request_id"),
        forms_df.where("bad_field IS NULL").select("request_id").toArrow(),
    )
    existing_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    assert_same_rows(
        service.append_inference_log(spark, awkward, tmp_path),
        brute_force.append_inference_log(awkward),
    )
    assert all(path.read_bytes() == content for path, content in existing_files.items())


def test_upload_outputs_after_rerun(spark, awkward, tmp_path):
    uploads.score_upload_files(spark, awkward, tmp_path)
    scored = uploads.score_upload_files(spark, awkward, tmp_path).toArrow().to_pandas()
    log_df = upload_log(spark, str(tmp_path / "upload_log")).read()
    assert_same_rows(log_df.select(*scored), scored)
    assert (
        log_df.select("upload_id", "logged_at").distinct().count()
        == scored.upload_id.nunique()
    )

    csv_by_upload_id = {
        upload_id: text for upload_id, _, _, text in ROWS["upload_files"]
    }
    rejected = pd.read_parquet(tmp_path / "refused_uploads.parquet")
    assert sorted(rejected.upload_id) == sorted(
        set(csv_by_upload_id) - set(scored.upload_id)
    )
    assert list(rejected.csv_text) == [
        csv_by_upload_id[upload_id] for upload_id in rejected.upload_id
    ]
    assert_same_rows(
        pq.read_table(tmp_path / "upload_previews.parquet"),
        scored.query("record_no <= 20"),
    )
    assert_same_rows(
        pq.read_table(tmp_path / "upload_kpis.parquet"),
        brute_force.compute_kpis(scored, "upload_id"),
    )


def test_run_store_import_is_idempotent(spark, awkward, tmp_path):
    first_df = tracking.import_run_store(spark, awkward, tmp_path)
    rerun_df = tracking.import_run_store(spark, awkward, tmp_path)
    assert_same_rows(
        rerun_df.where("outcome = 'unchanged'").drop("outcome"),
        first_df.drop("outcome").toArrow(),
    )

    params = {
        (run_id, name): value
        for run_id, name, value in read_table(
            spark, str(tmp_path), "run_params"
        ).collect()
    }
    assert len(params) == len(ROWS["run_params"]) + 1
    assert (params["r0", "dropout"], params["new", "deep/name"]) == (
        "0.9",
        " two\nlines é ",
    )
    expected = defined("merge_metric_history", awkward).to_pandas()
    merged = (
        tracking.merge_metric_history(spark, awkward, tmp_path).toArrow().to_pandas()
    )
    assert (merged.n_before.sum(), merged.n_added.sum()) == (
        expected.n_before.sum() + expected.n_added.sum(),
        0,
    )
    assert (
        len(pd.read_parquet(tmp_path / "description_quarantine.parquet").dropna()) == 4
    )
    assert sorted(
        pd.read_parquet(tmp_path / "metric_quarantine.parquet").line_no
    ) == list(range(1, 10))


def test_registry_lists_runs_recorded_before_and_after_merges(spark, tmp_path):
    data_dir = copy_tables(tmp_path, "run_files")

    def start_run_with_f1(run_name: str, f1: float):
        run = start_run(spark, data_dir, "trials", run_name, {})
        run.log_metrics(0, {"final_val_f1": f1})
        return run

    first_run = start_run_with_f1("one", 0.5)
    tracking.import_run_store(spark, data_dir, data_dir)
    first_run.end(FINISHED)
    awkward_tables.write(
        tmp_path / "data", {"holdout_scores": [(first_run.run_id, "valid", 1, 1, 0.7)]}
    )
    registry.promote_winning_run(spark, data_dir, data_dir)
    start_run_with_f1("two", 0.25).end(FINISHED)
    assert [
        (row.run_name, row.f1)
        for row in registry.compare_runs(spark, data_dir).orderBy("place").collect()
    ] == [
        ("one", 0.5),
        ("two", 0.25),
    ]
    assert [
        row.run_name for row in registry.production_runs(spark, data_dir).collect()
    ] == ["one"]
    assert read_table(spark, data_dir, "runs").count() == 6


def test_promotion_publishes_and_tags_best_runs(spark, sample, tmp_path):
    best_runs = registry.promote_winning_run(spark, sample, tmp_path).collect()
    published = (
        pd.read_parquet(tmp_path / "promotions.parquet")
        .set_index("run_id_txt")
        .threshold_txt
    )
    assert published.to_dict() == {
        row.run_id: f"{row.threshold:.4f}" for row in best_runs
    }
    before, after = (
        dict(read_table(spark, str(p), "runs")["run_id", "stage"].collect())
        for p in (sample, tmp_path)
    )
    assert after == before | dict.fromkeys(published.index, "prod")


def test_registry_lookups_by_name(spark, awkward, caplog):
    caplog.set_level("WARNING", "sparkscore")
    assert {
        row.experiment_name
        for row in registry.list_recent_runs(spark, awkward, "Main").collect()
    } == {"Main"}
    curves_df = registry.learning_curves(
        spark, awkward, experiment="main", run_name="own_1"
    )
    assert {row.run_id for row in curves_df.collect()} == {"r1"}
    with pytest.raises(LookupError, match="experiment named 'old'"):
        registry.list_recent_runs(spark, awkward, "old")
    with pytest.raises(LookupError, match="run named 'own_1'"):
        registry.learning_curves(spark, awkward, experiment="Main", run_name="own_1")
    assert (
        not registry.find_runs_by_name(spark, awkward, "^BÚS").isEmpty()
        and not caplog.text
    )
    assert (
        registry.find_runs_by_name(spark, awkward, "phase9").isEmpty()
        and "no run name matches" in caplog.text
    )
