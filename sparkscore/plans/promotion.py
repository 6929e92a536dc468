"""Model promotion jobs: publish the best run in the registry and score requests using only the published artifacts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from sparkscore.functions.numeric import sigmoid
from sparkscore.model.scorer import Scorer, network_logit
from sparkscore.operators.cleaning import CleaningModel
from sparkscore.operators.curves import ScoreRanking
from sparkscore.operators.joins import LookupTable
from sparkscore.operators.preprocessing import Preprocessing, fit_scaler
from sparkscore.operators.serving import as_log_entries, with_features
from sparkscore.plans.fitted import best_threshold, load_applicants
from sparkscore.runtime import create_local_dataframe, materialize_to_parquet
from sparkscore.sources import bundles, files
from sparkscore.sources.bundles import Bundle
from sparkscore.sources.logs import request_log
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.registry import active, finished_runs_with_metric
from sparkscore.sources.tables import read_table

log = logging.getLogger(__name__)

THRESHOLD_DECIMALS = 4
PUBLISHED_SCHEMA = "run_id string, bundle string, threshold double"
SERVED_SCHEMA = f"request_id bigint, batch_id bigint, {PUBLISHED_SCHEMA}, prob_default double, prediction int"


def publish_best_run(
    spark: SparkSession, data_dir: str, out_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Publish the run with the highest validation F1 among finished, active runs with a valid saved model.

    Overwrites ``publication`` with the run ID, best-F1 threshold, feature order, clipping limits, and refitted medians
    and scaler. If no run qualifies, the publication is empty. ``models_dir`` contains the runs and bundles.
    """
    outputs = Outputs.of(spark, out_dir, "publish_best_run")
    model = _find_best_model(spark, models_dir or data_dir)
    if model is None:
        log.warning("no finished run has a usable saved model")
        outputs.json("publication", {})
        return create_local_dataframe(spark, [], PUBLISHED_SCHEMA)

    applicants = load_applicants(spark, data_dir)
    preprocessing = fit_scaler(applicants.train, model.unscaled())
    y_prob = sigmoid(network_logit(model.network, preprocessing.inputs())).alias(
        "y_prob"
    )
    scored_df = materialize_to_parquet(
        applicants.valid.select("split", col("target").alias("y_true"), y_prob)
    )
    threshold = round(
        best_threshold(ScoreRanking(scored_df, ["split"])), THRESHOLD_DECIMALS
    )
    metadata = {"run_id": model.run_id, "bundle": model.name, "threshold": threshold}
    fitted_params = {
        "cleaning": applicants.cleaning.to_document(),
        "preprocessing": preprocessing.to_document(),
    }
    outputs.json("publication", metadata | fitted_params)
    return create_local_dataframe(spark, [tuple(metadata.values())], PUBLISHED_SCHEMA)


def score_published(
    spark: SparkSession, data_dir: str, out_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Deduplicate and score requests using the ``publication`` in ``out_dir``, without reading any training table.

    Fails if the published model no longer exists. Appends requests to ``inference_log`` unless already logged.
    """
    outputs = Outputs.of(spark, out_dir, "score_published")
    publication = files.read_json(spark, outputs.path("publication.json"))
    empty_df = create_local_dataframe(spark, [], SERVED_SCHEMA)
    if not publication:
        return empty_df
    run_id = publication["run_id"]
    name = publication["bundle"]
    networks = {
        model.name: model.network
        for model in bundles.load_run_bundles(spark, models_dir or data_dir, run_id)
    }
    if name not in networks:
        raise LookupError(f"run {run_id!r} no longer has the published model {name!r}")
    preprocessing = Preprocessing.from_document(publication["preprocessing"])
    cleaning = CleaningModel.from_document(publication["cleaning"])
    scorer = Scorer(
        networks[name], preprocessing, publication["threshold"], run_id, cleaning
    )

    requests_df = with_features(read_table(spark, data_dir, "score_requests")).drop(
        "channel", "sex"
    )
    scored_df = materialize_to_parquet(
        scorer.score(requests_df.dropDuplicates(["request_id"]))
    )
    request_log(spark, outputs.path("inference_log")).append(
        as_log_entries(scored_df, "requested_at")
    )
    return scored_df.withColumns({"run_id": lit(run_id), "bundle": lit(name)}).select(
        *empty_df.columns
    )


def serve_promoted_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Run ``publish_best_run`` followed by ``score_published``."""
    publication_dir = Outputs.of(spark, out_dir, "serve_promoted_run").folder
    publish_best_run(spark, data_dir, publication_dir, models_dir)
    return score_published(spark, data_dir, publication_dir, models_dir)


def _find_best_model(spark: SparkSession, models_dir: str) -> Bundle | None:
    bundles_df = bundles.settings(
        read_table(spark, models_dir, "model_bundles")
    ).select("bundle", "run_id")
    runs_with_model = LookupTable(bundles_df.select("run_id").distinct(), ["run_id"])
    metrics_df = runs_with_model.join_to(
        read_table(spark, models_dir, "run_metrics"), "left_semi", salt_by="ts_ms"
    )
    runs_df = finished_runs_with_metric(
        active(spark, models_dir, "runs"), metrics_df, "final_val_f1"
    )
    candidates_df = runs_df.join(
        active(spark, models_dir, "experiments"), "experiment_id"
    ).join(bundles_df, "run_id")
    ranked_df = candidates_df.orderBy(
        desc("final_val_f1"), desc("start_ms"), "run_id", "bundle"
    ).select("bundle")
    models = (
        bundles.load_bundles(spark, models_dir, [name])[0]
        for (name,) in ranked_df.toLocalIterator()
    )
    return next((model for model in models if not model.problem), None)
