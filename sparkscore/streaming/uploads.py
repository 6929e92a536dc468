"""Streaming job that scores uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from sparkscore.functions.decisions import decision_counts
from sparkscore.operators.serving import as_log_entries, score_by_call
from sparkscore.plans.fitted import PRODUCTION_BUNDLE, service_scorer
from sparkscore.runtime import run_concurrently
from sparkscore.schema import TABLE_SCHEMAS
from sparkscore.sources.logs import AppendLog, upload_log
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import stream_table
from sparkscore.sources.uploads import triage_uploads
from sparkscore.streaming.running import foreach_batch_writer, load_or_fit_scorer, run

COUNT_COLUMNS = ("n_total", "n_risk", "n_no_risk")
RECEIPT_SCHEMA = (
    "upload_id bigint, verdict string, n_total bigint, n_risk bigint, n_no_risk bigint, "
    "mean_prob double, uploaded_at timestamp"
)
REJECTION_SCHEMA = f"{TABLE_SCHEMAS['upload_files']}, verdict string"


def stream_upload_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    export_headers: bool = False,
) -> DataFrame:
    """Score incoming uploads and write one row per upload to ``receipts``. Invalid files do not fail the stream.

    Scored records are appended to ``upload_log``, and rejected files are stored in full in ``refusal_log``. If
    ``export_headers`` is set, the public export's column names are also accepted.
    """
    out = Outputs.of(spark, out_dir, "stream_upload_scoring")
    scorer = load_or_fit_scorer(
        out, lambda: service_scorer(spark, data_dir, bundle, models_dir)
    )
    record_log = upload_log(spark, out.path("upload_log"))
    rejection_log = AppendLog(
        spark, out.path("refusal_log"), REJECTION_SCHEMA, ["upload_id"], "uploaded_at"
    )
    receipt_log = AppendLog(
        spark, out.path("receipts"), RECEIPT_SCHEMA, ["upload_id"], "uploaded_at"
    )

    def score_batch(uploads_df: DataFrame, _batch_id: int) -> None:
        triage = triage_uploads(uploads_df, export_headers)
        scored_df = score_by_call(
            triage.records, scorer, call="upload_id", row_key="record_no"
        )
        totals_df = scored_df.groupBy("upload_id").agg(
            *decision_counts(), avg("prob_default").alias("mean_prob")
        )
        summary_df = triage.verdicts.join(totals_df, "upload_id", "left").fillna(
            0, COUNT_COLUMNS
        )
        upload_times_df = uploads_df.select("upload_id", "uploaded_at")
        days = receipt_log.days_of(upload_times_df)
        run_concurrently(
            spark,
            lambda: record_log.append(
                as_log_entries(scored_df, "uploaded_at"), days=days
            ),
            lambda: rejection_log.append(triage.refused, days=days),
            lambda: receipt_log.append(
                upload_times_df.join(summary_df, "upload_id"), days=days
            ),
        )

    run(
        foreach_batch_writer(
            stream_table(spark, data_dir, "upload_files"), score_batch
        ),
        out,
        every,
    )
    return receipt_log.read().drop("uploaded_at")
