"""End-to-end pipelines from raw applicants to decisions, with stages that exchange data through persisted outputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from sparkscore.functions.decisions import DEFAULT_THRESHOLD, decide
from sparkscore.functions.numeric import sigmoid
from sparkscore.model.config import WINNER, TrainingConfig
from sparkscore.model.experiment import TrainingSet, open_experiment
from sparkscore.model.scorer import network_logit
from sparkscore.operators.curves import ScoreRanking, metrics_at_threshold
from sparkscore.operators.preprocessing import Preprocessing, fit_preprocessing
from sparkscore.operators.splitting import DEFAULT_SEED
from sparkscore.plans.fitted import PRODUCTION_BUNDLE, best_threshold, load_applicants
from sparkscore.plans.preparation import clean_applicants
from sparkscore.plans.saved_models import export_predictions
from sparkscore.plans.training import MAIN_EXPERIMENT
from sparkscore.runtime import run_concurrently, materialize_to_parquet
from sparkscore.schema import DATASETS, MEASURES, require_columns
from sparkscore.sources import files
from sparkscore.sources.bundles import Bundle, load_bundle, save_bundle
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import read_applicant_csv, read_applicants, table_path

log = logging.getLogger(__name__)

# Bundle name of the trained model before its threshold is selected.
CANDIDATE = "candidate"


def raw_to_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean, preprocess, train the production network, select its threshold, publish it, and score the test table.

    Rerunning with the same ``out_dir`` resumes after the last completed stage (or, during training, the
    last completed epoch), unless the inputs or the seed have changed. The model is published as bundle ``prod``.
    """
    return Chain(
        data_dir,
        Outputs.of(spark, out_dir, "raw_to_decisions"),
        replace(WINNER, seed=seed),
    ).run()


def csv_to_predictions(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    models_dir: str,
    out_dir: str | None = None,
    bundle: str = PRODUCTION_BUNDLE,
    prefix: str = "export",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Clean two raw CSV exports and write the cleaned tables and a saved model's predictions as CSV.

    Each export, a file or a directory, is parsed once with ``read_applicant_csv`` into the ``typed`` data directory.
    The remaining outputs come from ``clean_applicants`` and ``export_predictions``.
    """
    out = Outputs.of(spark, out_dir, "csv_to_predictions")
    typed = replace(out, folder=out.path("typed"))

    def ingest_csv(dataset: str, path: str, *label_cols: str) -> None:
        df = require_columns(
            read_applicant_csv(spark, path), (*label_cols, *MEASURES), path
        )
        typed.table(f"applicants_{dataset}", df)

    run_concurrently(
        spark,
        lambda: ingest_csv("train", train_csv, "target"),
        lambda: ingest_csv("test", test_csv),
    )
    _, predictions = run_concurrently(
        spark,
        lambda: clean_applicants(spark, typed.folder, out.folder, as_csv=True),
        lambda: export_predictions(
            spark,
            typed.folder,
            out.folder,
            bundle,
            prefix,
            threshold,
            models_dir,
            as_csv=True,
        ),
    )
    return predictions


@dataclass(frozen=True)
class Chain:
    """The ``raw_to_decisions`` pipeline. Each stage reads only the raw tables or the outputs of earlier stages."""

    data_dir: str
    out: Outputs
    config: TrainingConfig

    def run(self) -> DataFrame:
        """Run the stages not marked as finished in ``progress.json`` and return the test predictions."""
        inputs = {"config": self.config.to_params(), "tables": self._fingerprints()}
        progress = (
            self._read_json("progress")
            if files.exists(self.out.spark, self.out.path("progress.json"))
            else {}
        )
        finished = progress["finished"] if progress.get("inputs") == inputs else []
        self.out.json("progress", {"inputs": inputs, "finished": finished})
        for stage in (self.clean, self.prepare, self.train, self.publish, self.score):
            if stage.__name__ in finished:
                log.info("stage %s is already finished", stage.__name__)
                continue
            stage()
            finished.append(stage.__name__)
            self.out.json("progress", {"inputs": inputs, "finished": finished})
        return self._read_table("test_predictions")

    def clean(self) -> None:
        """Write both cleaned tables with their split assignments, and the cleaning rules."""
        applicants = load_applicants(self.out.spark, self.data_dir)
        run_concurrently(
            self.out.spark,
            lambda: self.out.table("train_clean", applicants.labelled),
            lambda: self.out.table("test_clean", applicants.test()),
        )
        self.out.json("cleaning_summary", applicants.cleaning.to_document())

    def prepare(self) -> None:
        """Fit preprocessing on the training split and write its parameters."""
        preprocessing = fit_preprocessing(
            self._read_table("train_clean").filter("split = 'train'")
        )
        self.out.json("preprocess_meta", preprocessing.settled().to_document())

    def train(self) -> None:
        """Train the model, log the run, and save its best weights as the candidate bundle."""
        preprocessing = self._preprocessing()
        training_set = TrainingSet(
            self._read_table("train_clean"), preprocessing.inputs(), preprocessing
        )
        with open_experiment(
            MAIN_EXPERIMENT, self.out.folder, training_set, self.config.shard_rows
        ) as experiment:
            (run,) = experiment.train({"winner": self.config})
            save_bundle(
                self.out.spark, self.out.folder, experiment.bundle(run, CANDIDATE)
            )

    def publish(self) -> None:
        """Promote the candidate to production with its run id, feature order and best-F1 validation threshold."""
        model = load_bundle(self.out.spark, self.out.folder, CANDIDATE)
        valid_scores = self._scored(
            self._read_table("train_clean").filter("split = 'valid'"), model
        )
        threshold = best_threshold(
            ScoreRanking(materialize_to_parquet(valid_scores), ["split"])
        )
        save_bundle(
            self.out.spark,
            self.out.folder,
            replace(model, name=PRODUCTION_BUNDLE, threshold=threshold),
        )

    def score(self) -> None:
        """Write the published model's test predictions and, if any row has a label, their metrics."""
        model = load_bundle(self.out.spark, self.out.folder, PRODUCTION_BUNDLE)
        self.out.retire_json("test_metrics")
        decision_cols = {
            "threshold": lit(model.threshold),
            "y_pred": decide("y_prob", model.threshold),
        }
        predictions = (
            self._scored(self._read_table("test_clean"), model)
            .withColumns(decision_cols)
            .drop("split")
        )
        saved_predictions = self.out.table("test_predictions", predictions).withColumn(
            "split", lit("test")
        )
        for row in metrics_at_threshold(
            saved_predictions, ["split"], model.threshold
        ).collect():
            self.out.json("test_metrics", {**row.asDict(), "run_id": model.run_id})

    def _fingerprints(self) -> list[int | None]:
        tables = [
            read_applicants(self.out.spark, self.data_dir, dataset)
            for dataset in DATASETS
        ]
        return [df.agg(bit_xor(xxhash64(*df.columns))).first()[0] for df in tables]

    def _scored(self, df: DataFrame, model: Bundle) -> DataFrame:
        y_prob = sigmoid(network_logit(model.network, self._preprocessing().inputs()))
        return df.select(
            "split", "row_id", col("target").alias("y_true"), y_prob.alias("y_prob")
        )

    def _preprocessing(self) -> Preprocessing:
        return Preprocessing.from_document(self._read_json("preprocess_meta"))

    def _read_table(self, name: str) -> DataFrame:
        return self.out.spark.read.parquet(table_path(self.out.folder, name))

    def _read_json(self, name: str) -> dict:
        return files.read_json(self.out.spark, self.out.path(f"{name}.json"))
