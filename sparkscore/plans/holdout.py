"""Jobs that evaluate the holdout scores of previous runs.

Unless noted otherwise, only rows with a label of 0 or 1 and a score in [0, 1] are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from sparkscore.functions.decisions import (
    DEFAULT_THRESHOLD,
    OPERATING_THRESHOLD,
    PROBABILITY_BINS,
    bin_counts,
    is_probability,
    risk_band,
)
from sparkscore.functions.metrics import confusion_counts, rates
from sparkscore.operators import approx_curves
from sparkscore.operators.columns import record
from sparkscore.operators.curves import (
    ScoreCurves,
    ScoreRanking,
    area_under_roc,
    as_outcomes,
    confusion_at_thresholds,
    sweep_thresholds,
)
from sparkscore.operators.joins import LookupTable
from sparkscore.runtime import materialize_to_parquet
from sparkscore.sources.tables import read_applicants, read_table

RUN_KEYS = ("run_id",)
RUN_SPLIT_KEYS = ("run_id", "split")


def threshold_metrics(
    spark: SparkSession, data_dir: str, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and rates per run and split, at 0.5 and at the operating threshold."""
    thresholds = {"default": DEFAULT_THRESHOLD, "operating": threshold}
    return confusion_at_thresholds(
        _read_outcomes(spark, data_dir), RUN_SPLIT_KEYS, thresholds
    ).select("*", *rates())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and split."""
    return area_under_roc(_read_outcomes(spark, data_dir), RUN_SPLIT_KEYS)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact validation ROC curve, dropping redundant points."""
    return ScoreCurves(_read_scores(spark, data_dir, "valid"), RUN_KEYS).roc_points()


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact validation precision-recall curve."""
    return ScoreCurves(_read_scores(spark, data_dir, "valid"), RUN_KEYS).pr_points()


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises validation F1 for each run."""
    return ScoreRanking(_read_scores(spark, data_dir, "valid"), RUN_KEYS).best_f1()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted positive rate, precision, recall and F1 on validation per run, in threshold steps of 0.01."""
    sweep_df = sweep_thresholds(_read_outcomes(spark, data_dir, "valid"), RUN_KEYS)
    return sweep_df.select("*", *rates("risk_share", "precision", "recall", "f1"))


def test_metrics_at_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's labelled test scores at the threshold that maximises its validation F1."""
    best_df = best_f1_threshold(spark, data_dir).selectExpr(
        "run_id", "threshold", "f1 AS valid_f1"
    )
    test_df = LookupTable(best_df, RUN_KEYS).join_to(
        _read_outcomes(spark, data_dir, "test"), "inner", salt_by="row_id"
    )
    counts_df = test_df.groupBy(*best_df.columns).agg(
        *confusion_counts(col("score") >= col("threshold"))
    )
    return counts_df.select("*", *rates())


def probability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram with five fixed bins per run and split, including unlabelled rows."""
    counts_df = (
        read_table(spark, data_dir, "holdout_scores")
        .groupBy(*RUN_SPLIT_KEYS)
        .agg(*bin_counts("y_prob"))
    )
    bin_structs = [
        record(
            bin_no=lit(bin_no),
            bin_low=lit(low),
            bin_high=lit(high),
            n=col(f"bin_{bin_no}"),
        )
        for bin_no, (low, high) in enumerate(PROBABILITY_BINS, 1)
    ]
    return counts_df.select(*RUN_SPLIT_KEYS, inline(array(*bin_structs)))


def risk_band_outcomes(
    spark: SparkSession, data_dir: str, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compare predicted risk (all rows) with the observed default rate (labelled rows) per run, split and risk band."""
    by_band = _read_scores(spark, data_dir).groupBy(
        *RUN_SPLIT_KEYS, risk_band("y_prob").alias("risk_band")
    )
    label = when(col("y_true").isin(0, 1), col("y_true"))
    return by_band.agg(
        count("*").alias("n"),
        avg("y_prob").alias("mean_prob"),
        count_if(col("y_prob") >= threshold).alias("n_risk"),
        count(label).alias("n_labelled"),
        avg(label).alias("default_rate"),
    )


def label_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all stored scores to the current labels, count label mismatches and recompute AUC per run and split."""
    valid, test = (
        read_applicants(spark, data_dir, dataset).selectExpr(
            f"'{split}' AS split", "row_id", "target", "true AS known"
        )
        for split, dataset in (("valid", "train"), ("test", "test"))
    )
    joined_df = read_table(spark, data_dir, "holdout_scores").join(
        valid.unionByName(test), ["split", "row_id"], "left"
    )

    label_status = (
        when(isnull("known"), "n_unknown")
        .when(expr("y_true IN (0, 1) AND target = y_true"), "n_same")
        .when(expr("y_true IN (0, 1) AND target IN (0, 1)"), "n_changed")
        .otherwise("n_unlabelled")
    )
    count_columns = ("n_unknown", "n_unlabelled", "n_same", "n_changed")
    # Keep rows excluded from the AUC with a null score, so one pass computes both the counts and the AUC.
    score = when(is_probability("y_prob") & isnotnull("target"), col("y_prob"))
    outcomes_df = joined_df.withColumns(
        {"score": score, "finding": label_status}
    ).selectExpr(
        *RUN_SPLIT_KEYS,
        "score",
        "int(score IS NOT NULL AND target = 1) AS pos",
        "int(score IS NOT NULL AND target = 0) AS neg",
        *[f"int(finding = '{name}') AS {name}" for name in count_columns],
    )
    audit_df = area_under_roc(
        materialize_to_parquet(outcomes_df), RUN_SPLIT_KEYS, counters=count_columns
    )
    return audit_df.select(
        *RUN_SPLIT_KEYS, *count_columns, col("roc_auc").alias("current_roc_auc")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per run and split to within 0.002, in one scan and without sorting the scores."""
    return approx_curves.approx_area_under_roc(
        _read_outcomes(spark, data_dir), RUN_SPLIT_KEYS
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's validation ROC curve with 101 points, to within 0.002 on both axes."""
    return approx_curves.approx_roc_grid(
        _read_outcomes(spark, data_dir, "valid"), RUN_KEYS
    )


def approx_best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a threshold per run whose validation F1 is within 0.005 of the maximum, along with its exact F1."""
    return approx_curves.approx_best_f1(
        _read_outcomes(spark, data_dir, "valid"), RUN_KEYS, "row_id"
    )


def _read_scores(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    scores_df = read_table(spark, data_dir, "holdout_scores").filter(
        is_probability("y_prob")
    )
    return scores_df if split is None else scores_df.filter(col("split") == split)


def _read_outcomes(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return as_outcomes(_read_scores(spark, data_dir, split))
