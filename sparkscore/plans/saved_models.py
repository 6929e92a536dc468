"""Jobs that inspect, evaluate and compare saved models. ``bundle`` is a bundle name or its run id."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import groupby
from operator import attrgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    transform,
)

from sparkscore.functions.decisions import DEFAULT_THRESHOLD, decide
from sparkscore.functions.metrics import confusion_cells, rates, weighted_bce_loss
from sparkscore.functions.numeric import fill_null, sigmoid
from sparkscore.functions.text import csv_field
from sparkscore.operators.columns import record
from sparkscore.operators.curves import (
    ScoreCurves,
    ScoreRanking,
    area_under_roc,
    as_outcomes,
    metrics_at_threshold,
)
from sparkscore.operators.joins import LookupTable
from sparkscore.operators.splitting import SplitConfig
from sparkscore.plans.fitted import (
    PRODUCTION_BUNDLE,
    Applicants,
    best_threshold,
    load_applicants,
    load_applicants_and_bundle,
)
from sparkscore.runtime import checkpoint, run_concurrently, materialize_to_parquet
from sparkscore.sources import bundles, files
from sparkscore.sources.bundles import Bundle
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import read_table

log = logging.getLogger(__name__)

# Sentinel for a missing label in a partially labelled test table.
NO_LABEL = -1

PREDICTION_SCHEMA = "split string, row_id bigint, y_true int, y_prob double, y_pred int"


def preprocess_meta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each saved model's preprocessing metadata into a table of per-feature parameters."""
    return bundles.preprocessing_rows(read_table(spark, data_dir, "model_bundles"))


def resolve_bundle_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each saved model's run id, threshold and input columns with defaults, and check its input width.

    Writes ``templates/<bundle>.csv``, the expected upload header for that model.
    """
    out = Outputs.of(spark, out_dir, "resolve_bundle_settings")
    settings = bundles.settings(read_table(spark, data_dir, "model_bundles"))
    header = array_join(transform("input_names", csv_field), ",")
    for name, line in settings.select("bundle", header).toLocalIterator():
        files.write_bytes(
            spark,
            out.path(f"templates/{quote(name, safe='')}.csv"),
            f"{line}\n".encode(),
        )
    return settings.selectExpr(
        "bundle",
        "run_id",
        "threshold",
        "array_join(input_names, ',') AS features",
        "size(input_names) AS n_features",
        "input_width",
        "input_width <=> size(input_names) AS width_ok",
    )


def evaluate_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    prefix: str = "evaluation",
    models_dir: str | None = None,
) -> DataFrame:
    """Score the validation split with a saved model and classify at both 0.5 and the best-F1 threshold.

    Writes ``<prefix>_valid_`` followed by ``metrics``, ``roc_points``, ``pr_points`` and ``predictions``.
    Fails if the network's input width differs from the number of features.
    """
    out = Outputs.of(spark, out_dir, "evaluate_validation")
    applicants, model = load_applicants_and_bundle(spark, data_dir, bundle, models_dir)
    scored = materialize_to_parquet(
        _make_predictor(applicants, model)(applicants.valid)
    )
    curves = ScoreCurves(scored, ["split"])
    f1_threshold = best_threshold(curves)

    predictions = scored.select(
        "row_id",
        "y_true",
        "y_prob",
        decide("y_prob", DEFAULT_THRESHOLD).alias("y_pred_thr_0_5"),
        decide("y_prob", f1_threshold).alias("y_pred_best_f1"),
        lit(f1_threshold).alias("best_threshold"),
    )

    def write_metrics() -> None:
        metrics = curves.quality(
            {"thr_0_5": DEFAULT_THRESHOLD, "thr_best_f1": f1_threshold}
        ).collect()
        out.json(
            f"{prefix}_valid_metrics",
            {row.setting: {**row.asDict(), "run_id": model.run_id} for row in metrics},
        )

    saved_predictions, *_ = run_concurrently(
        spark,
        lambda: out.table(f"{prefix}_valid_predictions", predictions),
        lambda: out.table(
            f"{prefix}_valid_roc_points", curves.roc_points().drop("split")
        ),
        lambda: out.table(
            f"{prefix}_valid_pr_points", curves.pr_points().drop("split")
        ),
        write_metrics,
    )
    return saved_predictions


def export_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    prefix: str = "export",
    threshold: float = DEFAULT_THRESHOLD,
    models_dir: str | None = None,
    as_csv: bool = False,
) -> DataFrame:
    """Score the validation split and the test table, if present, with a saved model.

    Writes ``<prefix>_<split>_predictions`` (as CSV with a header if ``as_csv``), ``<prefix>_<split>_metrics`` for
    each split with labels, and ``<prefix>_columns_used``. Stale outputs from a previous export are
    emptied. In a partially labelled test table, missing labels are exported as -1.
    """
    out = Outputs.of(spark, out_dir, "export_predictions")
    applicants, model = load_applicants_and_bundle(spark, data_dir, bundle, models_dir)
    predict = _make_predictor(applicants, model)

    def export_split(split: str) -> DataFrame:
        df = applicants.valid if split == "valid" else applicants.test()
        if split == "test" and not df.filter("target IS NOT NULL").isEmpty():
            df = df.withColumn("target", fill_null("target", NO_LABEL))
        predictions = predict(df).withColumn("y_pred", decide("y_prob", threshold))
        table_name = f"{prefix}_{split}_predictions"
        out.retire_table(
            table_name, PREDICTION_SCHEMA, ["parquet" if as_csv else "csv"]
        )
        saved_predictions = (
            out.csv(table_name, predictions)
            if as_csv
            else out.table(table_name, predictions)
        )
        for row in metrics_at_threshold(
            saved_predictions, ["split"], threshold
        ).collect():
            out.json(
                f"{prefix}_{split}_metrics", {**row.asDict(), "run_id": model.run_id}
            )
        return saved_predictions

    splits = ["valid", "test"]
    for split in splits:
        out.retire_json(f"{prefix}_{split}_metrics")
    if not applicants.has_test():
        out.retire_table(f"{prefix}_{splits.pop()}_predictions", PREDICTION_SCHEMA)
    valid, *test = run_concurrently(
        spark, *[partial(export_split, split) for split in splits]
    )
    out.json(f"{prefix}_columns_used", {"features": model.features})
    return valid.unionByName(*test) if test else valid


def export_metrics(
    spark: SparkSession,
    data_dir: str,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute a saved model's metrics on labelled rows: validation at 0.5 and the best-F1 threshold, test at 0.5."""
    applicants, model = load_applicants_and_bundle(spark, data_dir, bundle, models_dir)
    holdout = (
        applicants.valid.unionByName(applicants.test())
        if applicants.has_test()
        else applicants.valid
    )
    ranking = ScoreRanking(
        materialize_to_parquet(_make_predictor(applicants, model)(holdout)), ["split"]
    )
    metrics = ranking.quality(
        {"thr_0_5": DEFAULT_THRESHOLD, "thr_best_f1": best_threshold(ranking)}
    )
    return metrics.filter("split = 'valid' OR setting = 'thr_0_5'")


def network_logits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score the test applicants with every usable saved network, batching multiple networks per scan.

    Writes ``unusable_bundles`` with the reason for each skipped bundle.
    """
    applicants = load_applicants(spark, data_dir)
    errors = {}
    groups = _filter_usable_bundles(
        bundles.iter_bundle_groups(spark, models_dir or data_dir), errors
    )
    logits = _union_by_name(
        _stacked_logits(applicants.test(), applicants, models, "row_id")
        for models in groups
    )
    Outputs.of(spark, out_dir, "network_logits").json("unusable_bundles", errors)
    return logits.select(
        "bundle", "row_id", "logit", sigmoid(col("logit")).alias("y_prob")
    )


def evaluate_checkpoints(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute weighted loss and classification metrics per usable saved network on the train and validation splits."""
    applicants = load_applicants(spark, data_dir)
    (pos_weight,) = applicants.train.selectExpr(
        "count_if(target = 0) / greatest(count_if(target = 1), 1)"
    ).first()
    df = applicants.for_scoring()
    groups = _filter_usable_bundles(
        bundles.iter_bundle_groups(spark, models_dir or data_dir), {}
    )
    scored = _union_by_name(
        _stacked_logits(df, applicants, models, "split", "target") for models in groups
    )
    outcomes = as_outcomes(
        materialize_to_parquet(scored), score="logit", label="target"
    )
    logit = col("score")
    group_cols = ["bundle", "split"]
    sum_exprs = {
        "loss": weighted_bce_loss(logit, pos_weight),
        **confusion_cells(sigmoid(logit) >= DEFAULT_THRESHOLD),
    }
    return area_under_roc(outcomes, group_cols, sum_exprs).select(
        *group_cols,
        expr("n_pos + n_neg AS n"),
        lit(pos_weight).alias("pos_weight"),
        expr("loss / (n_pos + n_neg) AS loss"),
        *rates(),
        "roc_auc",
    )


def evaluate_own_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Evaluate each saved model, or those of one run, on the validation split given by its stored seed and fraction.

    The scaler is refitted on the matching train split. Writes ``own_split_predictions``, ``own_split_metrics/<bundle>``
    and ``unusable_bundles``. Rows for an unusable bundle are kept with null probabilities.
    """
    out = Outputs.of(spark, out_dir, "evaluate_own_split")
    bundles_dir = models_dir or data_dir
    groups = (
        [bundles.load_run_bundles(spark, bundles_dir, run_id)]
        if run_id
        else bundles.iter_bundle_groups(spark, bundles_dir)
    )
    split_by = cache(load_applicants(spark, data_dir).split_by)
    errors = {}

    def score_holdout(holdout: SplitConfig, models: Sequence[Bundle]) -> DataFrame:
        errors.update((model.name, model.problem) for model in models if model.problem)
        return _stacked_logits(
            split_by(holdout).valid, split_by(holdout), models, "row_id", "target"
        ).select(
            "bundle",
            "row_id",
            lit(holdout.seed).alias("random_state"),
            lit(holdout.share).alias("test_size"),
            col("target").alias("y_true"),
            sigmoid(col("logit")).alias("y_prob"),
        )

    holdout_key = attrgetter("holdout")
    scored_dfs = [
        score_holdout(holdout, list(holdout_models))
        for models in groups
        for holdout, holdout_models in groupby(
            sorted(models, key=holdout_key), holdout_key
        )
    ]
    predictions = _union_by_name(
        scored_dfs or [score_holdout(SplitConfig(), [])]
    ).withColumn("y_pred", decide("y_prob", DEFAULT_THRESHOLD))
    saved_df = out.table("own_split_predictions", predictions)
    metrics = checkpoint(
        metrics_at_threshold(
            saved_df.filter("y_prob IS NOT NULL"), ["bundle"], DEFAULT_THRESHOLD
        )
    )
    for row in metrics.toLocalIterator():
        out.json(f"own_split_metrics/{quote(row.bundle, safe='')}", row.asDict())
    out.json("unusable_bundles", errors)
    return LookupTable(metrics.select("bundle", "roc_auc"), ["bundle"]).join_to(
        saved_df, "left", salt_by="row_id"
    )


def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    champion: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
) -> DataFrame:
    """Compare each challenger model's decisions on the test applicants with the champion's.

    Each model uses its own threshold. Challengers are scored in the same projection as the champion to avoid a join.
    """
    applicants, champion_model = load_applicants_and_bundle(
        spark, data_dir, champion, models_dir
    )

    def score_with_champion(challengers: Sequence[Bundle]) -> DataFrame:
        models = [
            champion_model,
            *[model for model in challengers if model.name != champion_model.name],
        ]
        score_structs = [
            record(
                bundle=lit(model.name),
                threshold=lit(model.threshold),
                y_prob=sigmoid(logit),
            )
            for model, logit in zip(models, applicants.logits(models))
        ]
        scored = applicants.test().select(array(*score_structs).alias("verdicts"))
        return scored.select(
            get("verdicts", 0).alias("champion"), inline_outer("verdicts")
        )

    pairs = _union_by_name(
        map(
            score_with_champion,
            _filter_usable_bundles(
                bundles.iter_bundle_groups(spark, models_dir or data_dir), {}
            ),
        )
    )
    champion_pred = expr("champion.y_prob >= champion.threshold")
    challenger_pred = expr("y_prob >= threshold")
    return (
        pairs.filter(col("bundle") != champion_model.name)
        .groupBy("bundle", "threshold")
        .agg(
            count_if(champion_pred & challenger_pred).alias("n_both"),
            count_if(champion_pred & ~challenger_pred).alias("n_prod_only"),
            count_if(~champion_pred & challenger_pred).alias("n_other_only"),
            count_if(~champion_pred & ~challenger_pred).alias("n_neither"),
            expr("avg(abs(y_prob - champion.y_prob)) AS mean_abs_diff"),
        )
    )


def _filter_usable_bundles(
    groups: Iterable[Sequence[Bundle]], errors: dict[str, str]
) -> Iterator[list[Bundle]]:
    """Yield the usable bundles in each group. Log why the others are skipped and record the reasons in ``errors``."""
    for models in groups:
        for model in models:
            if model.problem:
                log.warning("bundle %r is left out: %s", model.name, model.problem)
                errors[model.name] = model.problem
        yield [model for model in models if not model.problem]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _stacked_logits(
    df: DataFrame, applicants: Applicants, models: Sequence[Bundle], *keep_cols: str
) -> DataFrame:
    """Return one row per model and input row, with ``bundle`` and ``logit`` (null for an unusable model)."""
    usable_models = [model for model in models if not model.problem]
    logits = dict(
        zip([model.name for model in usable_models], applicants.logits(usable_models))
    )
    logit_structs = array(
        *[
            record(bundle=lit(model.name), logit=logits.get(model.name, lit(None)))
            for model in models
        ]
    )
    return df.select(
        *keep_cols,
        inline(logit_structs.cast("array<struct<bundle: string, logit: double>>")),
    )


def _make_predictor(
    applicants: Applicants, model: Bundle
) -> Callable[[DataFrame], DataFrame]:
    y_prob = sigmoid(applicants.logits([model])[0]).alias("y_prob")
    return lambda df: df.select(
        "split", "row_id", col("target").alias("y_true"), y_prob
    )
