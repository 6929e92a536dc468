"""Streaming jobs that process the scoring service's requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, current_timestamp, expr

from sparkscore.functions.decisions import bin_counts, decision_counts, risk_band
from sparkscore.functions.times import HOUR, truncate, utc_month
from sparkscore.operators.joins import LookupTable
from sparkscore.operators.serving import as_log_entries, with_features
from sparkscore.plans.fitted import PRODUCTION_BUNDLE, service_scorer, training_scorer
from sparkscore.plans.service import DECISION_COLUMNS
from sparkscore.sources.logs import AppendLog, request_log
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.snapshots import KeyedTable
from sparkscore.sources.tables import stream_table, table_path
from sparkscore.streaming.running import (
    SMALL_STATE_PARTITIONS,
    foreach_batch_writer,
    upsert_streaming_aggregate,
    load_or_fit_scorer,
    run,
)

LEDGER_SCHEMA = "request_id bigint, hour_start timestamp, channel string, prob_default double, prediction int, is_late boolean"
HOURLY_SCHEMA = "hour_start timestamp, channel string, n_total bigint, n_risk bigint, mean_prob double, n_late bigint"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
) -> DataFrame:
    """Score each incoming request with the training preprocessing and append it to ``scores``. Stateless."""
    out = Outputs.of(spark, out_dir, "stream_score_requests")
    scorer = load_or_fit_scorer(
        out, lambda: training_scorer(spark, data_dir, bundle, models_dir)
    )
    scored_df = scorer.score(_stream_raw_requests(spark, data_dir, spread=True))
    output_df = scored_df.select(
        *DECISION_COLUMNS, risk_band("prob_default").alias("risk_band")
    )
    path = table_path(out.folder, "scores")
    run(output_df.writeStream.format("parquet").option("path", path), out, every)
    return spark.read.schema(output_df.schema).parquet(path)


def stream_inference_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
) -> DataFrame:
    """Log each request exactly once in ``inference_log``, with the processing time of its micro-batch.

    Redelivered requests are deduplicated against the log, so streaming state does not grow with request volume.
    """
    out = Outputs.of(spark, out_dir, "stream_inference_log")
    scorer = load_or_fit_scorer(
        out, lambda: service_scorer(spark, data_dir, bundle, models_dir)
    )
    inference_log = request_log(spark, out.path("inference_log"))

    def log_batch(batch_df: DataFrame, _batch_id: int) -> None:
        inference_log.append(
            batch_df,
            lambda new_df: as_log_entries(scorer.score(new_df), current_timestamp()),
        )

    run(
        foreach_batch_writer(_stream_raw_requests(spark, data_dir), log_batch),
        out,
        every,
    )
    return inference_log.read().drop("arrived_at")


def stream_running_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
) -> DataFrame:
    """Maintain ``running_kpis``: running totals, risk counts and probability bins per channel, including duplicates."""
    out = Outputs.of(spark, out_dir, "stream_running_kpis")
    scorer = load_or_fit_scorer(
        out, lambda: service_scorer(spark, data_dir, bundle, models_dir)
    )
    scored_df = scorer.score(_stream_raw_requests(spark, data_dir, spread=True))
    totals_df = scored_df.groupBy("channel").agg(
        *decision_counts(), *bin_counts("prob_default")
    )
    return upsert_streaming_aggregate(
        totals_df, ["channel"], out, "running_kpis", every, SMALL_STATE_PARTITIONS
    )


def stream_hourly_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
) -> DataFrame:
    """Maintain ``hourly_decisions``: deduplicated request and risk metrics per UTC request hour and channel.

    New requests are appended to a narrow ledger table, from which each micro-batch recomputes the affected hours.
    This handles arbitrarily late or duplicate requests and makes micro-batch replays idempotent.
    """
    out = Outputs.of(spark, out_dir, "stream_hourly_decisions")
    scorer = load_or_fit_scorer(
        out, lambda: service_scorer(spark, data_dir, bundle, models_dir)
    )
    keys = ["hour_start", "channel"]
    ledger = AppendLog(
        spark,
        out.path("decision_ledger"),
        LEDGER_SCHEMA,
        ["request_id", "channel"],
        "hour_start",
    )
    table = KeyedTable(
        spark,
        out.path("hourly_decisions"),
        HOURLY_SCHEMA,
        keys,
        utc_month("hour_start"),
    )

    def upsert_hourly_metrics(batch_df: DataFrame, batch_id: int) -> None:
        affected_days_df = ledger.read(ledger.append(batch_df, scorer.score))
        affected_df = LookupTable(batch_df.select(*keys).distinct(), keys).join_to(
            affected_days_df, "left_semi", salt_by="request_id"
        )
        hourly_df = affected_df.groupBy(*keys).agg(
            count("*").alias("n_total"),
            F.sum("prediction").alias("n_risk"),
            avg("prob_default").alias("mean_prob"),
            count_if("is_late").alias("n_late"),
        )
        table.upsert(hourly_df, batch_id)

    is_late = expr("arrived_at > requested_at + INTERVAL 1 HOUR")
    requests_df = _stream_raw_requests(spark, data_dir).withColumns(
        {"hour_start": truncate("requested_at", HOUR), "is_late": is_late}
    )
    run(foreach_batch_writer(requests_df, upsert_hourly_metrics), out, every)
    return table.read()


def _stream_raw_requests(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return with_features(stream_table(spark, data_dir, "score_requests", spread))
