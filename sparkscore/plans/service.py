"""Jobs that process scoring service requests. Requests delivered more than once are deduplicated.

``bundle`` is a bundle name or its run id.
``scaler_file`` names a scaler saved by ``scale_applicants``; if omitted, one is fitted on the training table.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, isnull, when

from sparkscore.functions.decisions import (
    bin_counts,
    decision_counts,
    decision_label,
    risk_band,
)
from sparkscore.functions.numeric import sigmoid
from sparkscore.model.scorer import Scorer
from sparkscore.operators.serving import (
    as_log_entries,
    first_invalid_field,
    score_by_call,
    with_features,
)
from sparkscore.plans.fitted import PRODUCTION_BUNDLE, service_scorer, training_scorer
from sparkscore.runtime import run_concurrently, materialize_to_parquet
from sparkscore.schema import MEASURES
from sparkscore.sources.logs import request_log
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import (
    read_table,
    repartition_for_parallelism,
    table_path,
)

DECISION_COLUMNS = ("request_id", "batch_id", "prob_default", "prediction")


def score_service_requests(
    spark: SparkSession,
    data_dir: str,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    scaler_file: str | None = None,
    service_columns: bool = False,
) -> DataFrame:
    """Score all requests with the service's preprocessing: zero imputation and plain standardisation.

    With ``service_columns``, inputs are ordered by the bundle's service column list, and unknown columns default to 0.
    """
    scorer = service_scorer(
        spark, data_dir, bundle, models_dir, scaler_file, service_columns
    )
    return _score_and_deduplicate(spark, data_dir, scorer)


def score_with_training_profile(
    spark: SparkSession,
    data_dir: str,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
) -> DataFrame:
    """Score all requests with the same cleaning and preprocessing used to train the model."""
    return _score_and_deduplicate(
        spark, data_dir, training_scorer(spark, data_dir, bundle, models_dir)
    )


def score_form_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    scaler_file: str | None = None,
) -> DataFrame:
    """Validate form requests against the form's limits and assign each valid one a probability, risk band and decision.

    Invalid requests report their first ``bad_field`` instead. Only scored requests are appended to ``inference_log``.
    """
    out = Outputs.of(spark, out_dir, "score_form_requests")
    scorer = service_scorer(spark, data_dir, bundle, models_dir, scaler_file)
    forms = (
        _read_raw_requests(spark, data_dir)
        .filter("channel = 'form'")
        .distinct()
        .withColumn("bad_field", first_invalid_field())
    )
    probability = when(isnull("bad_field"), sigmoid(scorer.logit()))
    scored = materialize_to_parquet(
        scorer.decide(forms.withColumn("prob_default", probability))
    )

    log_entries = as_log_entries(scored.filter("bad_field IS NULL"), "requested_at")
    request_log(spark, out.path("inference_log")).append(log_entries)
    label_cols = (
        risk_band("prob_default").alias("risk_band"),
        decision_label("prediction").alias("decision"),
    )
    return scored.select(
        "request_id", "bad_field", "prob_default", "prediction", *label_cols
    )


def auto_sigmoid_scores(
    spark: SparkSession,
    data_dir: str,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    scaler_file: str | None = None,
) -> DataFrame:
    """Score requests with the service's per-call logit detection heuristic and flag the decisions it changes."""
    scorer = service_scorer(spark, data_dir, bundle, models_dir, scaler_file)
    id_cols = ("request_id", "batch_id")
    scored = score_by_call(
        _read_deduplicated_requests(spark, data_dir),
        scorer,
        call="batch_id",
        row_key="request_id",
        keep=id_cols,
    )
    differs = (col("prediction") == 1) != (
        sigmoid(col("raw_output")) >= scorer.threshold
    )
    return scored.select(
        *id_cols,
        "raw_output",
        "sigmoid_applied",
        "prob_default",
        "prediction",
        differs.alias("decision_differs"),
    )


def batch_kpis(
    spark: SparkSession,
    data_dir: str,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    scaler_file: str | None = None,
) -> DataFrame:
    """Compute totals, risk counts and the probability distribution for each scoring batch."""
    scored = score_service_requests(spark, data_dir, bundle, models_dir, scaler_file)
    return scored.groupBy("batch_id").agg(
        *decision_counts(), *bin_counts("prob_default")
    )


def append_inference_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    scaler_file: str | None = None,
) -> DataFrame:
    """Append scored requests to ``inference_log``, one batch per UTC arrival month, and return the log.

    Requests already in the log are not scored or logged again.
    """
    inference_log = request_log(
        spark, Outputs.of(spark, out_dir, "append_inference_log").path("inference_log")
    )
    requests = _read_raw_requests(spark, data_dir)
    scorer, all_days = run_concurrently(
        spark,
        lambda: service_scorer(spark, data_dir, bundle, models_dir, scaler_file),
        lambda: inference_log.days_of(requests),
    )
    for _, (*days,) in groupby(sorted(all_days), lambda day: day.rpartition("-")[0]):
        monthly_batch = requests.filter(
            f"arrived_at BETWEEN '{days[0]} 00:00:00Z' AND '{days[-1]} 23:59:59.999999Z'"
        )
        inference_log.append(
            monthly_batch,
            lambda new_df: as_log_entries(scorer.score(new_df), "requested_at"),
            days,
        )
    return inference_log.read().drop("arrived_at")


def train_serve_skew(
    spark: SparkSession,
    data_dir: str,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    scaler_file: str | None = None,
) -> DataFrame:
    """Measure how probabilities and decisions differ between serving and training preprocessing.

    Both scores are computed in one projection to avoid a join. ``has_gap`` flags a missing or infinite numeric input.
    """
    service, training = run_concurrently(
        spark,
        lambda: service_scorer(spark, data_dir, bundle, models_dir, scaler_file),
        lambda: training_scorer(spark, data_dir, bundle, models_dir),
    )
    scored = _read_deduplicated_requests(spark, data_dir, "channel").select(
        "channel",
        greatest(*map(isnull, MEASURES)).alias("has_gap"),
        sigmoid(service.logit()).alias("service"),
        sigmoid(training.logit()).alias("training"),
    )
    abs_diff = F.abs(col("service") - col("training"))
    service_pred = col("service") >= service.threshold
    training_pred = col("training") >= training.threshold
    return scored.groupBy("channel", "has_gap").agg(
        count("*").alias("n"),
        avg(abs_diff).alias("mean_abs_diff"),
        F.max(abs_diff).alias("max_abs_diff"),
        count_if(service_pred & ~training_pred).alias("n_service_only"),
        count_if(training_pred & ~service_pred).alias("n_training_only"),
    )


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(read_table(spark, data_dir, "score_requests"))


def _score_and_deduplicate(
    spark: SparkSession, data_dir: str, scorer: Scorer
) -> DataFrame:
    """Score requests, then deduplicate. Scoring the few duplicates is cheaper than shuffling every row's features."""
    requests = with_features(read_table(spark, data_dir, "score_requests"))
    repartitioned = repartition_for_parallelism(
        requests, table_path(data_dir, "score_requests"), "request_id"
    )
    return (
        scorer.score(repartitioned)
        .select(*DECISION_COLUMNS)
        .dropDuplicates(["request_id"])
    )


def _read_deduplicated_requests(
    spark: SparkSession, data_dir: str, *string_cols: str
) -> DataFrame:
    """Read deduplicated requests. Duplicates are identical, so adding ``string_cols`` to the key safely avoids a sort."""
    return _read_raw_requests(spark, data_dir).dropDuplicates(
        ["request_id", *string_cols]
    )
