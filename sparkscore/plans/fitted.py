"""Shared inputs that jobs derive from the training table: cleaned applicants, splits and scorers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sparkscore.functions.decisions import DEFAULT_THRESHOLD
from sparkscore.model.scorer import Scorer, network_logit
from sparkscore.operators.cleaning import CleaningModel, clean_table, fit_cleaning
from sparkscore.operators.curves import ScoreRanking
from sparkscore.operators.preprocessing import Preprocessing, fit_scaler, fit_scalers
from sparkscore.operators.splitting import SplitConfig, fit_stratified_split
from sparkscore.runtime import run_concurrently
from sparkscore.schema import FEATURES, MEASURES, SPLITS, require_columns
from sparkscore.sources import files
from sparkscore.sources.bundles import Bundle, load_bundle
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import (
    find_applicants,
    read_applicants,
    repartition_for_parallelism,
)

log = logging.getLogger(__name__)

PRODUCTION_BUNDLE = "prod"


@dataclass(frozen=True)
class Applicants:
    """The cleaned training table with its ``split`` column, and the fitted cleaning model."""

    data_dir: str
    cleaning: CleaningModel
    labelled: DataFrame
    holdout: SplitConfig = SplitConfig()

    def split_by(self, holdout: SplitConfig) -> Applicants:
        """Return the same cleaned applicants, split using the seed and share in ``holdout``."""
        if holdout == self.holdout:
            return self
        split_model = fit_stratified_split(self.labelled, holdout.share, holdout.salt)
        return replace(self, labelled=split_model.apply(self.labelled), holdout=holdout)

    def logits(self, models: Sequence[Bundle]) -> list[Column]:
        """Return a logit column per model for cleaned rows, refitting all scalers in one scan of the train split."""
        scalers = fit_scalers(self.train, [model.unscaled() for model in models])
        return [
            network_logit(model.network, scaler.inputs())
            for model, scaler in zip(models, scalers)
        ]

    @property
    def train(self) -> DataFrame:
        """The train split, used to fit parameters and weights."""
        return self.labelled.filter("split = 'train'")

    @property
    def valid(self) -> DataFrame:
        """The validation split, partitioned for scoring."""
        return self.for_scoring().filter("split = 'valid'")

    def for_scoring(self) -> DataFrame:
        """Return ``labelled`` with enough partitions to run inference on every core."""
        path = find_applicants(self.labelled.sparkSession, self.data_dir, "train")
        return repartition_for_parallelism(self.labelled, path, "row_id")

    def has_test(self) -> bool:
        """Return whether the data directory contains a test table."""
        return (
            find_applicants(self.labelled.sparkSession, self.data_dir, "test")
            is not None
        )

    def test(self) -> DataFrame:
        """Return the test table cleaned with the training medians, adding a null ``target`` column if missing."""
        raw_df = read_applicants(
            self.labelled.sparkSession, self.data_dir, "test", spread=True
        )
        require_columns(raw_df, MEASURES, "applicants_test")
        if "target" not in raw_df.columns:
            raw_df = raw_df.withColumn("target", lit(None).cast("int"))
        return clean_table(raw_df, self.cleaning, "test").withColumn(
            "split", lit("test")
        )


def load_applicants(spark: SparkSession, data_dir: str) -> Applicants:
    """Clean and split the training table, which must contain the target and all measure columns."""
    raw_df = read_applicants(spark, data_dir, "train")
    require_columns(raw_df, ("target", *MEASURES), "applicants_train")
    cleaning, split_model = run_concurrently(
        spark, lambda: fit_cleaning(raw_df), lambda: fit_stratified_split(raw_df)
    )
    return Applicants(
        data_dir, cleaning, split_model.apply(clean_table(raw_df, cleaning, "train"))
    )


def load_applicants_and_bundle(
    spark: SparkSession, data_dir: str, bundle: str, models_dir: str | None
) -> tuple[Applicants, Bundle]:
    """Load the cleaned applicants and a valid model bundle concurrently."""
    applicants, model = run_concurrently(
        spark,
        lambda: load_applicants(spark, data_dir),
        lambda: load_bundle(spark, models_dir or data_dir, bundle),
    )
    return applicants, model


def best_threshold(ranking: ScoreRanking) -> float:
    """Return the threshold that maximises F1 on the ``valid`` split, or 0.5 if that split is empty."""
    rows = ranking.best_f1().filter("split = 'valid'").select("threshold").collect()
    return rows[0].threshold if rows else DEFAULT_THRESHOLD


def write_scaled_splits(
    applicants: Applicants, scaler: Preprocessing, outputs: Outputs
) -> dict[str, DataFrame]:
    """Write ``scaler`` and the ``<split>_features`` and ``<split>_labels`` tables; return the tables by name."""
    scaled_df = scaler.apply(applicants.labelled)
    tables = {
        f"{split}_{suffix}": scaled_df.filter(col("split") == split).select(
            "row_id", *columns
        )
        for split in SPLITS
        for suffix, columns in (("features", FEATURES), ("labels", ["target"]))
    }
    outputs.json("scaler", scaler.to_document())
    return dict(
        zip(
            tables,
            run_concurrently(
                outputs.spark, *[partial(outputs.table, *kv) for kv in tables.items()]
            ),
        )
    )


def training_scorer(
    spark: SparkSession, data_dir: str, bundle: str, models_dir: str | None = None
) -> Scorer:
    """Build a scorer that matches training: cleaning, saved clipping limits and a scaler refitted on the train split."""
    applicants, model = load_applicants_and_bundle(spark, data_dir, bundle, models_dir)
    preprocessing = fit_scaler(applicants.train, model.unscaled())
    return Scorer(
        model.network, preprocessing, model.threshold, model.run_id, applicants.cleaning
    )


def service_scaler(
    spark: SparkSession, data_dir: str, scaler_file: str | None = None
) -> tuple[Preprocessing, str]:
    """Return the service's scaler and its origin: ``saved``, ``fitted`` on all cleaned training data, or ``identity``."""
    if scaler_file:
        try:
            return (
                Preprocessing.from_document(files.read_json(spark, scaler_file)).of(
                    FEATURES
                ),
                "saved",
            )
        except (OSError, Py4JJavaError, ValueError, LookupError, TypeError) as error:
            log.warning(
                "cannot use the saved scaler %s (%r); fitting one instead",
                scaler_file,
                error,
            )

    if find_applicants(spark, data_dir, "train") is not None:
        raw_df = read_applicants(spark, data_dir, "train")
        cleaning = fit_cleaning(raw_df)
        if cleaning.medians or not raw_df.isEmpty():
            clean_df = clean_table(raw_df, cleaning, "train")
            missing_features = {
                name: lit(0.0) for name in FEATURES if name not in clean_df.columns
            }
            return (
                fit_scaler(
                    clean_df.withColumns(missing_features).fillna(0.0, FEATURES)
                ),
                "fitted",
            )

    log.warning(
        "there is no saved scaler and no training data; features are scored unscaled"
    )
    return Preprocessing.identity(), "identity"


def service_scorer(
    spark: SparkSession,
    data_dir: str,
    bundle: str,
    models_dir: str | None = None,
    scaler_file: str | None = None,
    service_columns: bool = False,
) -> Scorer:
    """Build a scorer with the service's preprocessing: zero imputation and standardisation only.

    Inputs are aligned to the features that the network was trained on or, with ``service_columns``, to the
    column list that was saved for the service.
    """
    (scaler, _), model = run_concurrently(
        spark,
        lambda: service_scaler(spark, data_dir, scaler_file),
        lambda: load_bundle(spark, models_dir or data_dir, bundle),
    )
    input_columns = model.input_names if service_columns else model.features
    return Scorer(
        model.network, scaler.aligned_to(input_columns), model.threshold, model.run_id
    )
