"""Approximate ROC analysis and threshold search with guaranteed error bounds, without sorting the scores.

Spark's deterministic quantile sketch (Greenwald and Khanna, 2001) compresses each class in each group
to at most ``POINTS`` weighted scores. These are observed scores, so ties and tightly clustered values add
no error, and smaller classes are represented exactly. At any threshold, the fraction of a class predicted
positive has an error of at most ``e = 1 / POINTS + 1 / ACCURACY = 0.0009``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    percentile_approx,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from sparkscore.functions.metrics import rates
from sparkscore.functions.numeric import fill_null
from sparkscore.operators.curves import with_cumulative_counts, count_by_score
from sparkscore.operators.joins import LookupTable

POINTS = 1_250
ACCURACY = 10_000

# Maximum number of per-partition sketches merged by one task, regardless of group size.
SKETCHES_PER_MERGE = 1_024

# Binary search depth. The threshold search keeps fewer than 2 ** SEARCH_DEPTH candidates per group.
SEARCH_DEPTH = 11


def approx_area_under_roc(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's exact ``n_pos`` and ``n_neg``, and its ``roc_auc`` to within ``2e`` = 0.0018."""
    return (
        _confusion_at_thresholds(
            _compress_to_quantiles(outcomes_df, group_cols), group_cols
        )
        .groupBy(*group_cols, "n_pos", "n_neg")
        .agg(
            expr(
                "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
            )
        )
    )


def approx_roc_grid(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the best ``tpr`` at ``fpr_pct`` 0 to 100, within ``e`` on both axes, for groups with both classes."""
    points_df = _confusion_at_thresholds(
        _compress_to_quantiles(outcomes_df, group_cols), group_cols
    ).filter("n_pos > 0 AND n_neg > 0")
    key_cols = [*group_cols, "n_pos", "n_neg"]
    fpr_pct_ceil = expr("int((100 * fp + n_neg - 1) div n_neg) AS fpr_pct")
    steps_df = points_df.groupBy(*key_cols, fpr_pct_ceil).agg(F.max("tp").alias("tp"))
    best_tp_df = steps_df.groupBy(*key_cols).agg(
        expr("map_from_entries(collect_list(struct(fpr_pct, tp))) AS best_tp")
    )
    grid_df = best_tp_df.selectExpr("*", "explode(sequence(0, 100)) AS fpr_pct")
    tpr = F.max(expr("coalesce(best_tp[fpr_pct], 0) / n_pos")).over(
        Window.partitionBy(*group_cols).orderBy("fpr_pct")
    )
    return grid_df.select(*group_cols, "fpr_pct", "n_pos", "n_neg", tpr.alias("tpr"))


def approx_best_f1(
    outcomes_df: DataFrame, group_cols: Sequence[str], row_key: str
) -> DataFrame:
    """Return each group's size ``n``, a ``threshold`` with F1 within 0.005 of the optimum, and its exact ``f1``.

    Candidates are quantiles of the positive-class scores. Raising the optimal threshold to the next candidate
    adds no false positives and loses at most ``2e + 1 / 2047`` of the positives, which lowers F1 by at most twice
    that regardless of class imbalance. A second scan computes exact counts over all rows at each candidate.
    Scores must be between 0 and 1.
    """
    positives_df = _confusion_at_thresholds(
        _compress_to_quantiles(outcomes_df.filter("pos = 1"), group_cols), group_cols
    )
    recall_bucket = expr(f"((tp - 1) * {2**SEARCH_DEPTH - 1}) div n_pos")
    downsampled_df = positives_df.groupBy(*group_cols, recall_bucket).agg(
        F.max("score").alias("score")
    )
    candidates_df = downsampled_df.groupBy(*group_cols).agg(
        sort_array(collect_list("score")).alias("candidates")
    )

    search_df = (
        LookupTable(candidates_df, group_cols)
        .join_to(outcomes_df, "left", salt_by=row_key)
        .withColumn("reached", lit(0))
    )
    for stride in (2**depth for depth in reversed(range(SEARCH_DEPTH))):
        can_advance = f"get(candidates, reached + {stride - 1}) <= score"
        search_df = search_df.withColumn(
            "reached", expr(f"reached + IF({can_advance}, {stride}, 0)")
        )
    floored_df = search_df.withColumn(
        "score", fill_null(expr("get(candidates, reached - 1)"), 0.0)
    )

    counts_df = with_cumulative_counts(
        count_by_score(floored_df, group_cols), group_cols
    )
    counts_df = counts_df.selectExpr("*", "n_pos - tp AS fn", "n_pos + n_neg AS n")
    best = F.max(struct(*rates("f1"), col("score").alias("threshold"))).alias("best")
    return (
        counts_df.groupBy(*group_cols, "n")
        .agg(best)
        .select(*group_cols, "n", "best.threshold", "best.f1")
    )


def _compress_to_quantiles(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compress row-level outcomes to evenly spaced quantiles whose integer weights sum to the class sizes."""
    midpoints = ",".join(str((i + 0.5) / POINTS) for i in range(POINTS))
    quantiles = percentile_approx(
        "score", split(lit(midpoints), ",").cast("array<double>"), ACCURACY
    )
    sketches_df = (
        outcomes_df.withColumn(
            "merge_no", floor(spark_partition_id() / SKETCHES_PER_MERGE)
        )
        .groupBy(*group_cols, "pos", "merge_no")
        .agg(quantiles.alias("quantiles"), count("*").alias("n"))
        .selectExpr("*", f"least(n, {POINTS}) AS n_points")
    )
    selected_quantiles = f"transform(sequence(0, n_points - 1), i -> quantiles[int((i + 0.5D) * {POINTS} / n_points)])"
    weight = "(bigint(rint((i + 1) * n / n_points)) - bigint(rint(i * n / n_points)))"
    points_df = sketches_df.selectExpr(
        "*", f"posexplode_outer({selected_quantiles}) AS (i, score)"
    )
    return points_df.select(
        *group_cols,
        "score",
        expr(f"pos * {weight} AS pos"),
        expr(f"(1 - pos) * {weight} AS neg"),
    )


def _confusion_at_thresholds(
    points_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts at each threshold.

    Compressed groups are small, so one shuffle by group covers this aggregation and all downstream steps.
    """
    return with_cumulative_counts(
        count_by_score(points_df.repartition(*group_cols), group_cols), group_cols
    )
