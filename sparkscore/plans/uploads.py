"""Jobs that process CSV files uploaded to the scoring service. Each file is accepted or rejected as a whole.

Headers must use the internal column names. With ``export_headers``, the public export's headers are also accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkscore.functions.decisions import bin_counts, decision_counts
from sparkscore.operators.serving import as_log_entries, score_by_call
from sparkscore.plans.fitted import PRODUCTION_BUNDLE, service_scorer
from sparkscore.runtime import run_concurrently
from sparkscore.schema import FEATURES
from sparkscore.sources.logs import upload_log
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import read_table
from sparkscore.sources.uploads import check_uploads, triage_uploads

PREVIEW_RECORDS = 20


def check_upload_files(
    spark: SparkSession, data_dir: str, export_headers: bool = False
) -> DataFrame:
    """Validate each upload against the model's input columns and report whether it can be scored.

    The result is ``malformed``, ``no_records``, ``too_many_fields``, ``not_numeric`` or ``accepted``.
    Missing columns and records with too few fields do not cause a file to be rejected.
    """
    return check_uploads(read_table(spark, data_dir, "upload_files"), export_headers)


def parse_upload_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_headers: bool = False,
) -> DataFrame:
    """Parse uploads with different schemas into one table of the model's eleven input features.

    Writes ``refused_uploads``, which holds each rejected file in full with its validation result.
    """
    uploads = triage_uploads(
        read_table(spark, data_dir, "upload_files"), export_headers
    )
    Outputs.of(spark, out_dir, "parse_upload_files").table(
        "refused_uploads", uploads.refused
    )
    return uploads.records.drop("uploaded_at")


def score_upload_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    scaler_file: str | None = None,
    export_headers: bool = False,
    service_columns: bool = False,
    as_csv: bool = False,
) -> DataFrame:
    """Score the records of all valid uploads with the service's scoring logic, then save and log the predictions.

    Writes ``predictions``, which is returned, ``refused_uploads``, ``upload_kpis`` (counts and probability
    bins) and ``upload_previews``, and appends new records to ``upload_log`` with their upload timestamp.
    Predictions are written as CSV if ``as_csv``. See ``score_service_requests`` for ``service_columns``.
    """
    out = Outputs.of(spark, out_dir, "score_upload_files")
    scorer, uploads = run_concurrently(
        spark,
        lambda: service_scorer(
            spark, data_dir, bundle, models_dir, scaler_file, service_columns
        ),
        lambda: triage_uploads(
            read_table(spark, data_dir, "upload_files"), export_headers
        ),
    )
    scored = score_by_call(
        uploads.records, scorer, call="upload_id", row_key="record_no"
    )
    predictions = scored.select(
        "upload_id", "record_no", *FEATURES, "prob_default", "prediction"
    )
    kpis = scored.groupBy("upload_id").agg(
        *decision_counts(), *bin_counts("prob_default")
    )
    inference_log = upload_log(spark, out.path("upload_log"))
    saved_predictions, *_ = run_concurrently(
        spark,
        lambda: (out.csv if as_csv else out.table)("predictions", predictions),
        lambda: out.table(
            "upload_previews", predictions.filter(col("record_no") <= PREVIEW_RECORDS)
        ),
        lambda: out.table("upload_kpis", kpis),
        lambda: out.table("refused_uploads", uploads.refused),
        lambda: inference_log.append(as_log_entries(scored, "uploaded_at")),
    )
    return saved_predictions
