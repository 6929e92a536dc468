"""Jobs that clean, split and scale the applicant data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sparkscore.operators.cleaning import clean_table, fit_cleaning, summarise_cleaning
from sparkscore.operators.preprocessing import fit_preprocessing, fit_scaler
from sparkscore.operators.splitting import (
    DEFAULT_SEED,
    fit_stratified_split,
    add_hash_split,
    validation_row_count,
)
from sparkscore.plans.fitted import (
    PRODUCTION_BUNDLE,
    load_applicants,
    load_applicants_and_bundle,
    service_scaler,
    write_scaled_splits,
)
from sparkscore.runtime import run_concurrently, collect_tuples, create_local_dataframe
from sparkscore.schema import DATASETS, FEATURES, MEASURES
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import find_applicants, read_applicants

CLEAN_COLUMNS = ("row_id", "target", *MEASURES, "sex", "sex_num")


def clean_applicants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_csv: bool = False
) -> DataFrame:
    """Add the synthetic sex columns, cap outliers and impute missing values in both tables with the training medians.

    The inputs may be Parquet or CSV; rules for columns missing from an input are skipped. Writes
    ``train_clean`` and ``test_clean`` (as CSV with a header if ``as_csv``), which keep any extra columns, and
    ``cleaning_summary``.
    """
    outputs = Outputs.of(spark, out_dir, "clean_applicants")
    raw_dfs = {
        dataset: read_applicants(spark, data_dir, dataset) for dataset in DATASETS
    }
    cleaning = fit_cleaning(raw_dfs["train"])

    def clean_and_write(dataset: str) -> DataFrame:
        clean_df = clean_table(raw_dfs[dataset], cleaning, dataset, keep_extra=True)
        if as_csv:
            outputs.csv(f"{dataset}_clean", clean_df)
        else:
            clean_df = outputs.table(f"{dataset}_clean", clean_df)
        return clean_df.select(
            lit(dataset).alias("dataset"),
            *[c for c in CLEAN_COLUMNS if c in clean_df.columns],
        )

    train_df, test_df = run_concurrently(
        spark, *[partial(clean_and_write, dataset) for dataset in DATASETS]
    )
    paths = {
        "inputs": {
            dataset: find_applicants(spark, data_dir, dataset) for dataset in DATASETS
        },
        "outputs": {
            dataset: outputs.path(f"{dataset}_clean.{'csv' if as_csv else 'parquet'}")
            for dataset in DATASETS
        },
    }
    outputs.json(
        "cleaning_summary",
        {**cleaning.to_document(), "added_columns": ["sex", "sex_num"], **paths},
    )
    return train_df.unionByName(test_df, allowMissingColumns=True)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cleaning rules, the fitted medians and the number of values changed in each table."""
    raw_dfs = {
        dataset: read_applicants(spark, data_dir, dataset) for dataset in DATASETS
    }
    cleaning = fit_cleaning(raw_dfs["train"])
    train_df, test_df = (
        summarise_cleaning(df, cleaning).select(lit(dataset).alias("dataset"), "*")
        for dataset, df in raw_dfs.items()
    )
    return train_df.unionByName(test_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table 80/20 with exact per-class counts, deterministically so later jobs can reproduce it."""
    labels_df = read_applicants(spark, data_dir, "train").select("row_id", "target")
    return fit_stratified_split(labels_df).apply(labels_df)


def approx_stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split roughly 80/20 by hash in one scan, so each applicant's assignment stays stable as the table grows."""
    return add_hash_split(
        read_applicants(spark, data_dir, "train").select("row_id", "target"), seed
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's label distribution and the positive class weight that training would use.

    Stratification is exact, so train and validation counts are derived from the class sizes without assigning rows.
    A table without a ``target`` column is counted as entirely unlabelled.
    """

    def count_labels(dataset: str) -> list[int]:
        df = read_applicants(spark, data_dir, dataset)
        counts = (
            dict(collect_tuples(df.groupBy("target").count()))
            if "target" in df.columns
            else {None: df.count()}
        )
        return [counts.get(label, 0) for label in (0, 1, None)]

    all_counts, test_counts = run_concurrently(
        spark, *[partial(count_labels, dataset) for dataset in DATASETS]
    )
    valid_counts = [
        validation_row_count(all_counts[0]),
        validation_row_count(all_counts[1]),
        0,
    ]
    train_counts = [n_all - n_valid for n_all, n_valid in zip(all_counts, valid_counts)]
    rows = [
        ("all", *all_counts),
        ("train", *train_counts),
        ("valid", *valid_counts),
        ("test", *test_counts),
    ]
    return create_local_dataframe(
        spark, rows, "split string, n_neg bigint, n_pos bigint, n_unlabelled bigint"
    ).selectExpr(
        "*",
        "try_divide(n_pos, n_pos + n_neg) AS pos_share",
        "n_neg / greatest(n_pos, 1) AS pos_weight",
    )


def scale_applicants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the baseline preprocessing: split the cleaned training table and standardise it with train split statistics.

    Writes ``<split>_features`` and ``<split>_labels``, which share the join key ``row_id``, and ``scaler``.
    """
    applicants = load_applicants(spark, data_dir)
    scaler = fit_scaler(applicants.train)
    write_scaled_splits(
        applicants, scaler, Outputs.of(spark, out_dir, "scale_applicants")
    )
    return scaler.apply(applicants.labelled).select(
        "row_id", "split", "target", *FEATURES
    )


def prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main preprocessing: split, then winsorise, log-transform and standardise, fitting on the train split.

    Fails if the target or a feature is missing. Writes ``preprocess_meta``.
    """
    applicants = load_applicants(spark, data_dir)
    preprocessing = fit_preprocessing(applicants.train)
    Outputs.of(spark, out_dir, "prepare_features").json(
        "preprocess_meta", preprocessing.to_document()
    )
    return preprocessing.apply(applicants.labelled).select(
        "row_id", "split", "target", *FEATURES
    )


def fit_feature_params(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the clipping limits, means and scales that transform cleaned applicants into network inputs.

    Writes ``preprocess_meta``, which round-trips through ``Preprocessing.from_document``.
    """
    preprocessing = fit_preprocessing(load_applicants(spark, data_dir).train)
    Outputs.of(spark, out_dir, "fit_feature_params").json(
        "preprocess_meta", preprocessing.to_document()
    )
    return preprocessing.to_frame(spark)


def fit_service_scaler(
    spark: SparkSession, data_dir: str, scaler_file: str | None = None
) -> DataFrame:
    """Return the service's saved scaler, falling back to one fitted on all cleaned training rows, then to identity."""
    scaler, origin = service_scaler(spark, data_dir, scaler_file)
    return scaler.to_frame(spark).select(
        "feature", "feature_no", "mean", "scale", lit(origin).alias("origin")
    )


def apply_saved_preprocessing(
    spark: SparkSession,
    data_dir: str,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
) -> DataFrame:
    """Preprocess every split using a saved model's clipping limits and a scaler refitted on the train split."""
    applicants, model = load_applicants_and_bundle(spark, data_dir, bundle, models_dir)
    preprocessing = fit_scaler(applicants.train, model.unscaled(FEATURES))
    all_splits_df = applicants.labelled.unionByName(applicants.test())
    return preprocessing.apply(all_splits_df).select(
        "split", "row_id", "target", *FEATURES
    )
