"""Pandas reference implementations of the jobs that SQL cannot express: neural network and quoted CSV jobs.

A function named after a job takes the data directory and returns that job's expected output.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from sparkscore.schema import FEATURES, MEASURES
from tests.helpers import defined

FEATURES = list(FEATURES)
MEASURES = list(MEASURES)
MISSING_VALUE_TOKENS = {
    "",
    "NA",
    "N/A",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "inf",
    "-inf",
}
CLASSIFICATION_METRICS = ["accuracy", "precision", "recall", "f1"]


def _run_sql_definition(name: str, folder: str) -> pd.DataFrame:
    return defined(name, folder).to_pandas()


def sigmoid(logits):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def forward(layers: list[dict], inputs) -> np.ndarray:
    """Run a forward pass and return the logits. Duplicate rows are computed once, so their scores tie exactly."""
    unique_inputs, inverse_indices = np.unique(
        np.nan_to_num(np.asarray(inputs, dtype=float)), axis=0, return_inverse=True
    )
    return activations(layers, unique_inputs)[inverse_indices.ravel(), 0]


def activations(layers: list[dict], values: np.ndarray) -> np.ndarray:
    for layer in layers:
        values = values @ np.array(layer["weights"]).T + layer["bias"]
        if layer["norm_mean"] is not None:
            std = np.sqrt(np.array(layer["norm_var"]) + 1e-5)
            values = (values - layer["norm_mean"]) / std * layer["norm_gain"] + layer[
                "norm_shift"
            ]
        if layer["activation"] == "GELU":
            values = (
                values
                * (1 + np.vectorize(math.erf, otypes=[float])(values / math.sqrt(2)))
                / 2
            )
        elif layer["activation"]:
            values = np.maximum(
                values, 0.01 * values if layer["activation"] == "LeakyReLU" else 0
            )
    return values


def auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (
        (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
        if n_pos and n_neg
        else None
    )


def compute_classification_metrics(labels, predictions) -> list[float]:
    tp = (predictions & (labels == 1)).sum()
    n_pred_pos = predictions.sum()
    n_pos = labels.sum()
    return [
        (predictions == labels).mean(),
        tp / max(n_pred_pos, 1),
        tp / max(n_pos, 1),
        2 * tp / max(n_pred_pos + n_pos, 1),
    ]


def best_threshold(labels, scores) -> float | None:
    labels, scores = np.asarray(labels), np.asarray(scores)

    def compute_f1(threshold):
        _, precision, recall, _ = compute_classification_metrics(
            labels, scores >= threshold
        )
        return 2 * precision * recall / (precision + recall + 1e-9)

    return max(np.unique(scores), key=compute_f1, default=None)


def loss(labels, logits, pos_weight: float) -> float | None:
    sample_losses = np.where(
        labels == 1, pos_weight * np.logaddexp(0, -logits), np.logaddexp(0, logits)
    )
    return sample_losses.mean() if len(sample_losses) else None


def _pos_weight(df: pd.DataFrame) -> float:
    labels = df.target[df.split == "train"]
    return (labels == 0).sum() / max((labels == 1).sum(), 1)


@cache
def _load_usable_bundles(folder: str) -> dict[str, dict]:
    thresholds = (
        _run_sql_definition("resolve_bundle_settings", folder)
        .set_index("bundle")
        .threshold
    )
    bundles = {}
    for row in pq.read_table(f"{folder}/model_bundles.parquet").to_pylist():
        meta = json.loads(row["meta_json"])
        if set(meta["features"]) <= set(FEATURES) and len(meta["features"]) == len(
            row["layers"][0]["weights"][0]
        ):
            bundles[row["bundle"]] = {
                **meta,
                "layers": row["layers"],
                "threshold": thresholds[row["bundle"]],
            }
    return bundles


@cache
def _clean(folder: str) -> pd.DataFrame:
    clean_df = _run_sql_definition("clean_applicants", folder)
    splits = clean_df.row_id.map(
        _run_sql_definition("stratified_split", folder).set_index("row_id").split
    )
    return clean_df.assign(split=np.where(clean_df.dataset == "test", "test", splits))


def _prepare_inputs(
    folder: str, bundle: dict, df: pd.DataFrame, train: pd.DataFrame | None = None
) -> pd.DataFrame:
    def transform_features(frame):
        frame = frame[bundle["features"]].astype(float)
        for name in frame:
            if name in bundle["winsor_caps"]:
                frame[name] = frame[name].clip(
                    bundle["winsor_caps"][name]["p1"],
                    bundle["winsor_caps"][name]["p99"],
                )
            if name in bundle["log_cols"]:
                frame[name] = np.log1p(frame[name].clip(lower=0))
        return frame

    train = transform_features(
        _clean(folder).query("split == 'train'") if train is None else train
    )
    return (transform_features(df) - train.mean().fillna(0)) / train.std(ddof=0).where(
        train.nunique() > 1, 1
    )


def _score_applicants(folder: str, name: str) -> pd.DataFrame:
    bundle = _load_usable_bundles(folder)[name]
    clean_df = _clean(folder)
    logits = forward(bundle["layers"], _prepare_inputs(folder, bundle, clean_df))
    return clean_df.assign(
        bundle=name, y_true=clean_df.target, logit=logits, y_prob=sigmoid(logits)
    )


def network_logits(folder):
    scored_df = pd.concat(
        _score_applicants(folder, name) for name in _load_usable_bundles(folder)
    )
    return scored_df.query("split == 'test'")[["bundle", "row_id", "logit", "y_prob"]]


def evaluate_validation(folder):
    df = _score_applicants(folder, "prod").query("split == 'valid'")[
        ["row_id", "y_true", "y_prob"]
    ]
    threshold = best_threshold(df.y_true, df.y_prob) or 0.0
    return df.assign(
        y_pred_thr_0_5=df.y_prob >= 0.5,
        y_pred_best_f1=df.y_prob >= threshold,
        best_threshold=threshold,
    )


def export_predictions(folder):
    df = _score_applicants(folder, "prod").query("split != 'train'")[
        ["split", "row_id", "y_true", "y_prob"]
    ]
    if df.query("split == 'test'").y_true.notna().any():
        df = df.fillna({"y_true": -1})
    return df.assign(y_pred=df.y_prob >= 0.5)


def export_metrics(folder):
    results = []
    for split, df in export_predictions(folder).query("y_true >= 0").groupby("split"):
        thresholds = {"thr_0_5": 0.5}
        if split == "valid":
            thresholds["thr_best_f1"] = best_threshold(df.y_true, df.y_prob)
        for setting, threshold in thresholds.items():
            metrics = [
                *compute_classification_metrics(df.y_true, df.y_prob >= threshold),
                auc(df.y_true, df.y_prob),
            ]
            results.append([split, setting, threshold, len(df), *metrics])
    return pd.DataFrame(
        results,
        columns=[
            "split",
            "setting",
            "threshold",
            "n",
            *CLASSIFICATION_METRICS,
            "roc_auc",
        ],
    )


def evaluate_checkpoints(folder):
    results = []
    pos_weight = _pos_weight(_clean(folder))
    for name in _load_usable_bundles(folder):
        for split, df in (
            _score_applicants(folder, name).query("split != 'test'").groupby("split")
        ):
            metrics = [
                *compute_classification_metrics(df.y_true, df.y_prob >= 0.5),
                auc(df.y_true, df.logit),
            ]
            results.append(
                [
                    name,
                    split,
                    len(df),
                    pos_weight,
                    loss(df.y_true, df.logit, pos_weight),
                    *metrics,
                ]
            )
    return pd.DataFrame(
        results,
        columns=[
            "bundle",
            "split",
            "n",
            "pos_weight",
            "loss",
            *CLASSIFICATION_METRICS,
            "roc_auc",
        ],
    )


def split_train_valid(
    folder: str, seed: int, share: float
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a stratified train/validation split of the cleaned training data."""
    df = _clean(folder).query("dataset == 'train'")
    suffix = "" if seed == 42 else f":{seed}"
    digests = df.row_id.map(
        lambda row_id: hashlib.md5(f"{row_id}:split{suffix}".encode()).hexdigest()
    )
    by_class = df.loc[digests.sort_values().index].groupby("target")
    is_validation = by_class.cumcount() < np.floor(
        share * by_class.row_id.transform("size") + 0.5
    )
    return (
        df.loc[is_validation.index[~is_validation]],
        df.loc[is_validation.index[is_validation]],
    )


def evaluate_own_split(folder):
    results = []
    for name, meta in pd.read_parquet(f"{folder}/model_bundles.parquet")[
        ["bundle", "meta_json"]
    ].to_numpy():
        seed = json.loads(meta).get("random_state", 42)
        test_size = json.loads(meta).get("test_size", 0.2)
        train_df, valid_df = split_train_valid(folder, seed, test_size)
        df = valid_df.assign(
            bundle=name, random_state=seed, test_size=test_size, y_true=valid_df.target
        )
        if bundle := _load_usable_bundles(folder).get(name):
            y_prob = sigmoid(
                forward(
                    bundle["layers"],
                    _prepare_inputs(folder, bundle, valid_df, train_df),
                )
            )
            df = df.assign(
                y_prob=y_prob,
                y_pred=1.0 * (y_prob >= 0.5),
                roc_auc=auc(df.y_true, y_prob),
            )
        results.append(df)
    columns = [
        "bundle",
        "row_id",
        "random_state",
        "test_size",
        "y_true",
        "y_prob",
        "y_pred",
        "roc_auc",
    ]
    return pd.concat(results)[columns]


def champion_challenger(folder):
    scores = {
        name: df.y_prob.to_numpy()
        for name, df in network_logits(folder).groupby("bundle")
    }
    predictions = {
        name: y_prob >= _load_usable_bundles(folder)[name]["threshold"]
        for name, y_prob in scores.items()
    }
    results = []
    for name in set(scores) - {"prod"}:
        counts = [
            ((predictions["prod"] == a) & (predictions[name] == b)).sum()
            for a in (True, False)
            for b in (True, False)
        ]
        results.append(
            [
                name,
                _load_usable_bundles(folder)[name]["threshold"],
                *counts,
                abs(scores[name] - scores["prod"]).mean(),
            ]
        )
    columns = [
        "bundle",
        "threshold",
        "n_both",
        "n_prod_only",
        "n_other_only",
        "n_neither",
        "mean_abs_diff",
    ]
    return pd.DataFrame(results, columns=columns)


def fine_tune_checkpoint(folder):
    bundle = _load_usable_bundles(folder)["compact"]
    clean_df = _clean(folder)
    inputs = _prepare_inputs(folder, bundle, clean_df).fillna(0).to_numpy()
    labels = clean_df.target.to_numpy()
    pos_weight = _pos_weight(clean_df)
    train_mask = (clean_df.split == "train").to_numpy()
    valid_mask = (clean_df.split == "valid").to_numpy()
    results = []
    for optimizer in ("sgd", "adam", "adamw"):
        params = [
            np.array(layer[param_name])
            for layer in bundle["layers"]
            for param_name in ("weights", "bias")
        ]
        moment1 = [0 * p for p in params]
        moment2 = [0 * p for p in params]
        for step in range(11):
            w1, b1, w2, b2, w3, b3 = params
            h1 = np.maximum(inputs @ w1.T + b1, 0)
            h2 = np.maximum(h1 @ w2.T + b2, 0)
            logits = (h2 @ w3.T + b3)[:, 0]
            results.append(
                [
                    optimizer,
                    step,
                    *[
                        loss(labels[mask], logits[mask], pos_weight)
                        for mask in (train_mask, valid_mask)
                    ],
                ]
            )

            logit_grads = np.where(
                labels == 1, -pos_weight * sigmoid(-logits), sigmoid(logits)
            )
            d3 = (logit_grads * train_mask / max(train_mask.sum(), 1))[:, None]
            d2 = (d3 @ w3) * (h2 > 0)
            d1 = (d2 @ w2) * (h1 > 0)
            grads = [
                d1.T @ inputs,
                d1.sum(0),
                d2.T @ h1,
                d2.sum(0),
                d3.T @ h2,
                d3.sum(0),
            ]
            clip_coef = min(1, 1 / (math.sqrt(sum((g**2).sum() for g in grads)) + 1e-6))
            for i, p in enumerate(params):
                g = grads[i] * clip_coef + (0 if optimizer == "adamw" else 0.0005 * p)
                if optimizer == "sgd":
                    moment1[i] = update = 0.9 * moment1[i] + g
                else:
                    moment1[i], moment2[i] = (
                        0.9 * moment1[i] + 0.1 * g,
                        0.999 * moment2[i] + 0.001 * g * g,
                    )
                    update = (
                        moment1[i]
                        / (1 - 0.9 ** (step + 1))
                        / (np.sqrt(moment2[i] / (1 - 0.999 ** (step + 1))) + 1e-8)
                    )
                params[i] = (
                    p * (1 - 0.01 * 0.0005 if optimizer == "adamw" else 1)
                    - 0.01 * update
                )
    return pd.DataFrame(
        results, columns=["optimizer", "step", "train_loss", "val_loss"]
    )


def _service_logits(folder: str, df: pd.DataFrame) -> np.ndarray:
    scaler = _run_sql_definition("fit_service_scaler", folder).sort_values("feature_no")
    scaled = (df[FEATURES].to_numpy(float) - scaler["mean"].to_numpy()) / scaler[
        "scale"
    ].to_numpy()
    return forward(_load_usable_bundles(folder)["prod"]["layers"], scaled)


def _add_decisions(folder: str, df: pd.DataFrame, probabilities) -> pd.DataFrame:
    threshold = _load_usable_bundles(folder)["prod"]["threshold"]
    risk_bands = np.select(
        [probabilities < 0.33, probabilities < 0.66], ["low", "medium"], "high"
    )
    predictions = 1 * (probabilities >= threshold)
    return df.assign(
        prob_default=probabilities,
        prediction=predictions,
        threshold=threshold,
        risk_band=risk_bands,
    )


def _score_with_auto_sigmoid(folder: str, df: pd.DataFrame, call: str) -> pd.DataFrame:
    df = df.assign(raw_output=_service_logits(folder, df))
    needs_sigmoid = (~df.raw_output.between(0, 1)).groupby(df[call]).transform("any")
    probabilities = np.where(needs_sigmoid, sigmoid(df.raw_output), df.raw_output)
    return _add_decisions(
        folder, df.assign(sigmoid_applied=needs_sigmoid), probabilities
    )


@cache
def _read_raw_requests(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/score_requests.parquet")
    df[MEASURES] = df[MEASURES].where(np.isfinite(df[MEASURES]))
    return df.assign(
        sex_num=1.0 * (df.sex == "male"), has_gap=df[MEASURES].isna().any(axis=1)
    )


def _score_with_service_preprocessing(folder: str) -> pd.DataFrame:
    df = _read_raw_requests(folder).fillna(dict.fromkeys(MEASURES, 0.0))
    return _add_decisions(folder, df, sigmoid(_service_logits(folder, df)))


def _score_with_training_preprocessing(folder: str, name: str = "prod") -> pd.DataFrame:
    df = _read_raw_requests(folder).copy()
    bundle = _load_usable_bundles(folder)[name]
    for rule in (
        _run_sql_definition("cleaning_summary", folder)
        .query("dataset == 'train'")
        .itertuples()
    ):
        df[rule.feature] = (
            df[rule.feature]
            .clip(**{rule.cap_mode: rule.cap_limit})
            .fillna(rule.train_median)
        )
    return _add_decisions(
        folder,
        df,
        sigmoid(forward(bundle["layers"], _prepare_inputs(folder, bundle, df))),
    )


def compute_kpis(df: pd.DataFrame, key: str) -> pd.DataFrame:
    counts = {"n_total": 1, "n_risk": df.prediction, "n_no_risk": 1 - df.prediction}
    counts |= {
        f"bin_{i}": 1 * df.prob_default.between((i - 1) / 5, i / 5, "right")
        for i in range(1, 6)
    }
    return df[[key]].assign(**counts).groupby(key, as_index=False).sum()


def score_service_requests(folder):
    return _score_with_service_preprocessing(folder).drop_duplicates("request_id")[
        ["request_id", "batch_id", "prob_default", "prediction"]
    ]


def score_with_training_profile(folder):
    return (
        stream_score_requests(folder)
        .drop_duplicates("request_id")
        .drop(columns="risk_band")
    )


def stream_score_requests(folder):
    return _score_with_training_preprocessing(folder)[
        ["request_id", "batch_id", "prob_default", "prediction", "risk_band"]
    ]


def serve_promoted_run(folder):
    tables = ("experiments", "runs", "run_metrics")
    experiments_df, runs_df, metrics_df = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in tables
    )
    sorted_f1_df = metrics_df.query("metric == 'final_val_f1'").sort_values(
        ["step", "ts_ms", "metric_value"]
    )
    latest_f1_df = sorted_f1_df.groupby("run_id").tail(1)
    candidates_df = (
        _run_sql_definition("resolve_bundle_settings", folder)
        .merge(
            runs_df.query("status == 3 and lifecycle_stage == 'active'"), on="run_id"
        )
        .merge(experiments_df.query("lifecycle_stage == 'active'"), on="experiment_id")
        .merge(latest_f1_df[np.isfinite(latest_f1_df.metric_value)], on="run_id")
        .sort_values(
            ["metric_value", "start_ms", "run_id", "bundle"],
            ascending=[False, False, True, True],
        )
    )
    columns = [
        "request_id",
        "batch_id",
        "run_id",
        "bundle",
        "threshold",
        "prob_default",
        "prediction",
    ]
    best_run = next(
        (
            row
            for row in candidates_df.itertuples()
            if row.bundle in _load_usable_bundles(folder)
        ),
        None,
    )
    if best_run is None:
        return pd.DataFrame(columns=columns)
    valid_df = _score_applicants(folder, best_run.bundle).query("split == 'valid'")
    threshold = round(float(best_threshold(valid_df.y_true, valid_df.y_prob)), 4)
    df = (
        _score_with_training_preprocessing(folder, best_run.bundle)
        .drop_duplicates("request_id")
        .assign(threshold=threshold)
    )
    return df.assign(
        run_id=best_run.run_id,
        bundle=best_run.bundle,
        prediction=df.prob_default >= threshold,
    )[columns]


def profile_numeric_columns(folder, tables=("score_requests", "holdout_scores")):
    results = []
    for table in tables:
        df = pd.read_parquet(f"{folder}/{table}.parquet")
        df = df.drop(columns=["request_id", "batch_id", "row_id"], errors="ignore")
        numeric_df = df.select_dtypes("number").astype(float)
        finite_df = numeric_df.where(np.isfinite(numeric_df))
        for name in numeric_df:
            counts = [
                len(numeric_df),
                numeric_df[name].isna().sum(),
                np.isinf(numeric_df[name]).sum(),
            ]
            max_abs_corr = finite_df.corr()[name].drop(name).abs().max()
            results.append(
                [table, name, *counts, *finite_df[name].describe()[1:], max_abs_corr]
            )
    statistics = [
        "mean",
        "std",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
        "max_abs_corr",
    ]
    return pd.DataFrame(
        results,
        columns=[
            "table_name",
            "column_name",
            "n_rows",
            "n_null",
            "n_infinite",
            *statistics,
        ],
    )


def batch_kpis(folder):
    return compute_kpis(score_service_requests(folder), "batch_id")


def stream_running_kpis(folder):
    return compute_kpis(_score_with_service_preprocessing(folder), "channel")


def score_form_requests(folder):
    upper_bounds = {
        "util": 1,
        "debt_ratio": 2.5,
        "age": 85,
        "open_lines": 40,
        "real_estate": 10,
        "dependents": 10,
    }

    def find_invalid_field(request):
        for name in MEASURES:
            in_range = (
                (18 if name == "age" else 0)
                <= request[name]
                <= upper_bounds.get(name, math.inf)
            )
            if not in_range or (
                name not in ("util", "debt_ratio", "income") and request[name] % 1
            ):
                return name
        return None if request["sex"] in ("male", "female") else "sex"

    forms_df = (
        _read_raw_requests(folder)
        .query("channel == 'form'")
        .drop_duplicates("request_id")
    )
    validated_df = forms_df[["request_id"]].assign(
        bad_field=[
            find_invalid_field(request) for request in forms_df.to_dict("records")
        ]
    )
    accepted_index = validated_df.index[validated_df.bad_field.isna()]
    scored_df = _score_with_service_preprocessing(folder).loc[
        accepted_index, ["prob_default", "prediction", "risk_band"]
    ]
    return validated_df.join(
        scored_df.assign(decision=np.where(scored_df.prediction, "risk", "no_risk"))
    )


def auto_sigmoid_scores(folder):
    baseline_df = _score_with_service_preprocessing(folder).drop_duplicates(
        "request_id"
    )
    df = _score_with_auto_sigmoid(folder, baseline_df, "batch_id")
    columns = [
        "request_id",
        "batch_id",
        "raw_output",
        "sigmoid_applied",
        "prob_default",
        "prediction",
    ]
    return df[columns].assign(decision_differs=df.prediction != baseline_df.prediction)


def append_inference_log(folder):
    df = _score_with_service_preprocessing(folder).drop_duplicates("request_id")
    log_df = df[
        ["request_id", "batch_id", *FEATURES, "prob_default", "prediction", "threshold"]
    ]
    return log_df.assign(logged_at=df.requested_at.dt.floor("s"))


def train_serve_skew(folder):
    service_df, training_df = (
        scored_df.drop_duplicates("request_id")
        for scored_df in (
            _score_with_service_preprocessing(folder),
            _score_with_training_preprocessing(folder),
        )
    )
    df = service_df.assign(
        gap=abs(service_df.prob_default - training_df.prob_default),
        service_only=service_df.prediction > training_df.prediction,
        training_only=service_df.prediction < training_df.prediction,
    )
    return df.groupby(["channel", "has_gap"], as_index=False).agg(
        n=("gap", "size"),
        mean_abs_diff=("gap", "mean"),
        max_abs_diff=("gap", "max"),
        n_service_only=("service_only", "sum"),
        n_training_only=("training_only", "sum"),
    )


def stream_hourly_decisions(folder):
    df = _score_with_service_preprocessing(folder).drop_duplicates("request_id")
    df = df.assign(
        hour_start=df.requested_at.dt.floor("h"),
        late=df.arrived_at - df.requested_at > "1h",
    )
    return df.groupby(["hour_start", "channel"], as_index=False).agg(
        n_total=("late", "size"),
        n_risk=("prediction", "sum"),
        mean_prob=("prob_default", "mean"),
        n_late=("late", "sum"),
    )


def read_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, character by character. Return ``None`` if a quoted field is unterminated."""
    records, fields, state = [], [""], "new record"
    for character in text.removeprefix("\ufeff").replace("\r\n", "\n") + "\n":
        if state == "quoted":
            state = "after quote" if character == '"' else "quoted"
            fields[-1] += "" if character == '"' else character
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "new field"
        elif character == "\n":
            records += [] if state == "new record" else [fields]
            fields, state = [""], "new record"
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else records


def _parse_number(field: str) -> float:
    field = field.strip(" ")
    if field in MISSING_VALUE_TOKENS:
        return 0.0
    return (
        float(field)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field)
        else math.nan
    )


def judge_upload(text: str) -> tuple[tuple, list[list[float]]]:
    """Validate an upload. Return its verdict with details and, if accepted, its records aligned to ``FEATURES``."""
    parsed = read_csv(text)
    if parsed is None:
        return ("malformed", None, None, None), []
    header, *records = parsed or [[]]
    feature_rows = []
    for record in records:
        fields = dict(reversed(list(zip(header, record + [""] * len(header)))))
        fields.setdefault("sex_num", "1" if fields.get("sex") == "male" else "0")
        feature_rows.append([_parse_number(fields.get(name, "")) for name in FEATURES])
    errors = {
        "no_records": not records,
        "too_many_fields": any(len(record) > len(header) for record in records),
        "not_numeric": not np.isfinite(feature_rows).all(),
    }
    verdict = next((name for name, failed in errors.items() if failed), "accepted")
    missing = [
        name
        for name in FEATURES
        if name not in header and not (name == "sex_num" and "sex" in header)
    ]
    n_extra = sum(name not in [*FEATURES, "sex"] for name in header)
    return (verdict, len(records), ",".join(missing), n_extra), (
        feature_rows if verdict == "accepted" else []
    )


@cache
def _validate_uploads(folder: str) -> dict[int, tuple]:
    uploads_df = pd.read_parquet(f"{folder}/upload_files.parquet")
    return dict(zip(uploads_df.upload_id, map(judge_upload, uploads_df.csv_text)))


def check_upload_files(folder):
    rows = [
        (upload_id, *verdict)
        for upload_id, (verdict, _) in _validate_uploads(folder).items()
    ]
    return pd.DataFrame(
        rows,
        columns=["upload_id", "verdict", "n_records", "missing_columns", "n_extra"],
    )


def parse_upload_files(folder):
    uploads = _validate_uploads(folder).items()
    rows = [
        (upload_id, record_no, *record)
        for upload_id, (_, records) in uploads
        for record_no, record in enumerate(records, 1)
    ]
    return pd.DataFrame(rows, columns=["upload_id", "record_no", *FEATURES])


def score_upload_files(folder):
    records_df = parse_upload_files(folder)
    return _score_with_auto_sigmoid(folder, records_df, "upload_id")[
        [*records_df.columns, "prob_default", "prediction"]
    ]


def stream_upload_scoring(folder):
    scored_df = score_upload_files(folder)
    totals_df = compute_kpis(scored_df, "upload_id").set_index("upload_id")[
        ["n_total", "n_risk", "n_no_risk"]
    ]
    verdicts_df = check_upload_files(folder)[["upload_id", "verdict"]]
    counts = {
        name: [totals_df[name].get(upload_id, 0) for upload_id in verdicts_df.upload_id]
        for name in totals_df
    }
    return verdicts_df.assign(
        **counts,
        mean_prob=verdicts_df.upload_id.map(
            scored_df.groupby("upload_id").prob_default.mean()
        ),
    )
