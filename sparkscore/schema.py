"""Column names and schema definitions for the scoring system's tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

MEASURES = (
    "util",
    "age",
    "late_30_59",
    "debt_ratio",
    "income",
    "open_lines",
    "late_90",
    "real_estate",
    "late_60_89",
    "dependents",
)
LATE_COUNTS = ("late_30_59", "late_60_89", "late_90")
FEATURES = (*MEASURES, "sex_num")

# The two applicant tables are applicants_train and applicants_test.
DATASETS = ("train", "test")
# The training and validation splits of applicants_train.
SPLITS = ("train", "valid")

# Classifier evaluation metrics; the run registry logs them with a train_, val_ or final_val_ prefix.
QUALITY_METRICS = ("loss", "accuracy", "precision", "recall", "f1", "roc_auc")

# Status codes of a training run.
RUNNING, FINISHED, FAILED = 1, 3, 4


def double_columns_ddl(column_names: Iterable[str]) -> str:
    """Build a DDL string that declares each column as a double."""
    return ", ".join(f"`{name}` double" for name in column_names)


TABLE_SCHEMAS = {
    "applicant_lines": "file_name string, line_no bigint, dataset string, line_text string",
    "score_requests": (
        "request_id bigint, batch_id bigint, channel string, requested_at timestamp, "
        f"arrived_at timestamp, {double_columns_ddl(MEASURES)}, sex string"
    ),
    "upload_files": "upload_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "model_bundles": (
        "bundle string, run_id_txt string, threshold_txt string, columns_json string, meta_json string, "
        "layers array<struct<weights: array<array<double>>, bias: array<double>, "
        "norm_mean: array<double>, norm_var: array<double>, norm_gain: array<double>, "
        "norm_shift: array<double>, activation: string>>"
    ),
    "holdout_scores": "run_id string, split string, row_id bigint, y_true int, y_prob double",
    "experiments": "experiment_id bigint, experiment_name string, artifact_location string, lifecycle_stage string",
    "runs": (
        "run_id string, experiment_id bigint, run_name string, start_ms bigint, end_ms bigint, "
        "status int, lifecycle_stage string, stage string"
    ),
    "run_params": "run_id string, param string, param_value string",
    "run_metrics": "run_id string, metric string, ts_ms bigint, metric_value double, step int",
    "run_files": "file_path string, file_text string",
    "releases": (
        "release_id bigint, bundle string, published_at timestamp, "
        "scaler array<struct<feature: string, mean: double, scale: double>>"
    ),
    "training_configs": (
        "config_id bigint, run_name string, hidden_layers array<int>, activation string, dropout double, "
        "batch_norm boolean, optimizer string, learning_rate double, weight_decay double, batch_size int, "
        "epochs int, early_stopping_patience int, random_state int, test_size double"
    ),
}

# Primary keys of the run registry tables, which are written by both training and merges.
REGISTRY_KEYS = {
    "experiments": ["experiment_id"],
    "runs": ["run_id"],
    "run_params": ["run_id", "param"],
    "run_metrics": ["run_id", "metric", "ts_ms", "metric_value", "step"],
}

# Schema of the raw applicant exports. Cleaned and merged tables store every measure as a double.
RAW_APPLICANT_SCHEMA = (
    "row_id bigint, target int, util double, age bigint, late_30_59 bigint, debt_ratio double, income double, "
    "open_lines bigint, late_90 bigint, real_estate bigint, late_60_89 bigint, dependents double"
)


def require_columns(
    df: DataFrame, column_names: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing all missing columns."""
    missing = [name for name in column_names if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the column(s) {', '.join(missing)}")
    return df
