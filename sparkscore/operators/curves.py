"""Exact ROC and precision-recall analysis for any number of score groups of any size.

All metrics derive from per-score counts: the number of positives (``pos``) and negatives (``neg``) per group and
distinct ``score``. Ties are pre-aggregated before the shuffle; ``GroupOrder`` then splits large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline_outer, lit, max_by, struct

from sparkscore.functions.metrics import confusion_cells, confusion_counts, rates
from sparkscore.functions.numeric import safe_divide
from sparkscore.operators.ordering import (
    SLICE_COLUMN,
    GroupOrder,
    Terms,
    cumulative_window,
    whole,
)

# Avoids division by zero in the F1 threshold search when precision and recall are both 0.
F1_EPSILON = 1e-9


def as_outcomes(
    scored_df: DataFrame, score: str = "y_prob", label: str = "y_true"
) -> DataFrame:
    """Filter to rows labelled 0 or 1, and add ``score`` and the indicator columns ``pos`` and ``neg``."""
    labelled_df = scored_df.filter(col(label).isin(0, 1))
    return labelled_df.selectExpr(
        "*",
        f"`{score}` AS score",
        f"bigint(`{label}`) AS pos",
        f"1L - `{label}` AS neg",
    )


def count_by_score(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``pos`` and ``neg`` per group and score. Use ``cut_tally`` if score cardinality is unbounded."""
    return outcomes_df.groupBy(*group_cols, "score").agg(
        *[F.sum(name).alias(name) for name in ("pos", "neg")]
    )


def confusion_at_thresholds(
    outcomes_df: DataFrame,
    group_cols: Sequence[str],
    thresholds: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute confusion counts per group and named threshold (``setting``), plus any extra group aggregates."""
    threshold_structs = [
        struct(
            lit(name).alias("setting"),
            lit(float(threshold)).alias("threshold"),
            *confusion_counts(col("score") >= threshold),
        )
        for name, threshold in thresholds.items()
    ]
    counts_df = outcomes_df.groupBy(*group_cols).agg(
        array(*threshold_structs).alias("settings"), *extra_aggs
    )
    return counts_df.select("*", inline_outer("settings")).drop("settings")


def descending_score_order(group_cols: Sequence[str]) -> GroupOrder:
    """Return a ``GroupOrder`` that sorts each group by descending score."""
    return GroupOrder(list(group_cols), [-col("score")])


def area_under_roc(
    outcomes_df: DataFrame,
    group_cols: Sequence[str],
    extra_sums: Terms | None = None,
    counters: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and ``roc_auc`` per group (ties count as 0.5; AUC is null for a single class).

    ``extra_sums`` are additional expressions to sum in the same pass and must be linear in the counts. ``counters``
    are additional input columns to sum. The input is scanned twice, so persist it first if it is expensive to compute.
    """
    order, extra_sums = descending_score_order(group_cols), {
        **(extra_sums or {}),
        **dict(zip(counters, counters)),
    }
    counters = ["pos", "neg", *counters]
    # Each negative is outranked by all positives in earlier slices. Each slice also contributes half of its own pairs
    # plus half of ``lead`` (concordant minus discordant pairs). Tied rows share their running sums, so they cancel out.
    # Pair counts use doubles because they can overflow a bigint.
    range_window = order.within_slice.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_exprs = {
        "pos": "pos",
        "neg": "neg",
        "lead": F.expr("double(neg) * pos_so_far - double(pos) * neg_so_far"),
        **extra_sums,
    }
    u_statistic_sql = "sum(double(neg) * (ahead + pos / 2) + lead / 2)"
    return (
        order.cut_tally(
            outcomes_df.select(*group_cols, "score", *counters),
            counters,
            ties_may_stay=True,
        )
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(range_window)
                for name in ("pos", "neg")
            }
        )
        .groupBy(SLICE_COLUMN, *group_cols)
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
        .withColumn("ahead", F.sum("pos").over(order.across_slices) - col("pos"))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(pos) AS n_pos"),
            F.expr("sum(neg) AS n_neg"),
            F.expr(
                f"try_divide({u_statistic_sql}, double(sum(pos)) * sum(neg)) AS roc_auc"
            ),
            *[F.sum(name).alias(name) for name in extra_sums],
        )
    )


def metrics_at_threshold(
    scored_df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the labelled row count ``n``, rates and ``roc_auc`` per group from ``y_true`` and ``y_prob``."""
    auc_df = area_under_roc(
        as_outcomes(scored_df), group_cols, confusion_cells(col("score") >= threshold)
    )
    return auc_df.select(
        *group_cols,
        lit(threshold).alias("threshold"),
        F.expr("n_pos + n_neg AS n"),
        *rates(),
        "roc_auc",
    )


class ScoreRanking:
    """Confusion counts at every distinct score, aggregated from ``y_true`` and ``y_prob`` and sorted once."""

    _running: Terms = {"tp": "pos", "fp": "neg"}
    _totals: Terms = {"n_pos": "pos", "n_neg": "neg"}
    _following: Terms = {}

    def __init__(self, scored_df: DataFrame, group_cols: Sequence[str]):
        self.group = list(group_cols)
        self._order = descending_score_order(group_cols)
        outcomes_df = as_outcomes(scored_df).select(*group_cols, "score", "pos", "neg")
        sliced_df = self._order.cut_tally(outcomes_df, ["pos", "neg"]).withColumn(
            "one", lit(1)
        )
        self._thresholds = self._order.accumulate(
            sliced_df, self._running, self._totals, self._following
        )

    def quality(self, thresholds: Mapping[str, float]) -> DataFrame:
        """Compute ``metrics_at_threshold`` for several named thresholds (``setting``) without re-sorting."""
        roc_auc = F.expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
        )
        confusion_df = confusion_at_thresholds(
            self._thresholds,
            self.group,
            thresholds,
            F.expr("sum(pos + neg) AS n"),
            roc_auc,
        )
        return confusion_df.select(
            *self.group, "setting", "threshold", "n", *rates(), "roc_auc"
        )

    def best_f1(self) -> DataFrame:
        """Return each group's F1-maximising ``threshold`` (the lowest if tied), with its counts and rates."""
        precision = safe_divide("tp", F.expr("tp + fp"))
        recall = safe_divide("tp", "n_pos")
        f1 = 2 * precision * recall / (precision + recall + F1_EPSILON)
        candidate = F.expr(
            "struct(score AS threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn)"
        )
        best = max_by(candidate, struct(f1, -col("score"))).alias("best")
        return (
            self._thresholds.groupBy(*self.group)
            .agg(best)
            .select(*self.group, "best.*")
            .select("*", *rates())
        )


class ScoreCurves(ScoreRanking):
    """A ``ScoreRanking`` that adds each score's rank and the next score's counts to build ROC and PR curves."""

    _running = {**ScoreRanking._running, "place": "one"}
    _totals = {**ScoreRanking._totals, "n_places": "one"}
    _following = {"next_pos": "pos", "next_neg": "neg"}

    def roc_points(self) -> DataFrame:
        """Return ROC points by descending threshold, starting at the origin (``point_no`` 0, null threshold).

        An intermediate point is dropped if its ``pos`` and ``neg`` increments equal those of the next point.
        """
        retained_df = self._thresholds.filter(
            "place = 1 OR NOT (pos <=> next_pos AND neg <=> next_neg)"
        ).selectExpr(
            SLICE_COLUMN,
            *self.group,
            "score",
            "try_divide(fp, n_neg) AS fpr",
            "try_divide(tp, n_pos) AS tpr",
        )
        point_sql = "struct(point_no, score AS threshold, fpr, tpr)"
        origin_sql = "struct(0L AS point_no, double(NULL) AS threshold, 0 * fpr AS fpr, 0 * tpr AS tpr)"
        points = F.expr(
            f"inline(IF(point_no = 1, array({origin_sql}, {point_sql}), array({point_sql})))"
        )
        return self._order.accumulate(retained_df, {"point_no": lit(1)}).select(
            *self.group, points
        )

    def pr_points(self) -> DataFrame:
        """Return precision and recall at each score in ascending order, plus an endpoint at recall 0, precision 1."""
        point_sql = (
            "struct(n_places - place + 1 AS point_no, score AS threshold, "
            "coalesce(try_divide(tp, n_pos), 1D) AS recall, tp / (tp + fp) AS precision)"
        )
        endpoint_sql = "struct(n_places + 1 AS point_no, double(NULL) AS threshold, 0D AS recall, 1D AS precision)"
        points = F.expr(
            f"inline(IF(place = 1, array({point_sql}, {endpoint_sql}), array({point_sql})))"
        )
        return self._thresholds.select(*self.group, points)


def sweep_thresholds(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group at each ``threshold_pct`` from 0 to 100, for scores in [0, 1].

    Each row is bucketed once, at the highest threshold it meets, so later steps process only 101 rows per group.
    """
    # Correct the nearest percent by comparing doubles, since score * 100 may fall on either side of it.
    pct_bucket = F.expr("int(rint(score * 100)) - int(score < rint(score * 100) / 100)")
    bucketed_df = count_by_score(
        outcomes_df.withColumn("score", pct_bucket), group_cols
    )
    counts_by_pct = F.expr(
        "map_from_entries(collect_list(struct(score, struct(pos, neg))))"
    ).alias("counts")
    grid_df = (
        bucketed_df.groupBy(*group_cols)
        .agg(counts_by_pct)
        .selectExpr("*", "explode(sequence(0, 100)) AS score")
    )
    counts_df = grid_df.selectExpr(
        *group_cols, "score", "counts[score].pos AS pos", "counts[score].neg AS neg"
    )
    return with_cumulative_counts(
        counts_df.fillna(0, ["pos", "neg"]), group_cols
    ).selectExpr(
        *group_cols,
        "score AS threshold_pct",
        "tp",
        "fp",
        "n_pos - tp AS fn",
        "n_neg - fp AS tn",
    )


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``tp``, ``fp``, ``n_pos`` and ``n_neg`` to per-score counts. Uses a plain window, so groups must be small."""
    window = Window.partitionBy(*group_cols).orderBy(desc("score"))
    return counts_df.withColumns(
        {
            "tp": F.sum("pos").over(cumulative_window(window)),
            "fp": F.sum("neg").over(cumulative_window(window)),
            "n_pos": F.sum("pos").over(whole(window)),
            "n_neg": F.sum("neg").over(whole(window)),
        }
    )
