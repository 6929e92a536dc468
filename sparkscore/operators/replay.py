"""Replay early stopping and learning-rate scheduling over logged validation losses.

Both rules compare each loss with the last *accepted* best loss, so neither can be a window aggregate.
They are implemented as folds with Spark's ``aggregate``, with all runs processed in parallel. A history too
long for one array is split into pages of bounded size, and only the small fold state is carried between pages.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    trim,
    when,
)

from sparkscore.functions.numeric import fill_null
from sparkscore.functions.text import parse_decimal, parse_integer
from sparkscore.model import schedule
from sparkscore.operators.columns import record
from sparkscore.operators.metric_log import STEP_BLOCK_BITS
from sparkscore.operators.ordering import whole
from sparkscore.runtime import checkpoint, materialize_to_parquet


def replay_early_stop(
    losses: DataFrame, params: DataFrame, block_bits: int = STEP_BLOCK_BITS
) -> DataFrame:
    """Return each run's ``patience``, best step and loss, stop step, and the steps early stopping would have saved.

    ``losses`` must have one ``val_loss`` per ``run_id`` and ``step``.
    """
    patience = _positive_param(
        params, "early_stopping_patience", lambda text: parse_integer(text, "int")
    )

    def with_patience(pages: DataFrame) -> DataFrame:
        patience_or_default = fill_null(
            "early_stopping_patience", schedule.DEFAULT_PATIENCE
        )
        return pages.join(patience, "run_id", "left").withColumn(
            "patience", patience_or_default
        )

    def update_state(state: Column, point: Column) -> Column:
        stopped = state.stop_step.isNotNull()
        improved = ~stopped & (
            point.val_loss < state.best_loss - schedule.MIN_IMPROVEMENT
        )
        patience_exhausted = ~improved & (state.misses + 1 >= col("patience"))
        return record(
            best_loss=when(improved, point.val_loss).otherwise(state.best_loss),
            best_step=when(improved, point.step).otherwise(state.best_step),
            misses=when(improved, 0).otherwise(state.misses + 1),
            stop_step=coalesce(state.stop_step, when(patience_exhausted, point.step)),
        )

    null_step = lit(None).cast("int")
    init_state = record(
        best_loss=lit(math.inf),
        best_step=null_step,
        misses=lit(0).cast("bigint"),
        stop_step=null_step,
    )
    return (
        _fold_pages(losses, with_patience, init_state, update_state, block_bits)
        .filter("is_last")
        .selectExpr(
            "run_id",
            "patience",
            "state.best_step",
            "IF(state.best_step IS NULL, NULL, state.best_loss) AS best_loss",
            "state.stop_step",
            "n_steps",
            "greatest(state.misses - patience, 0) AS n_saved",
        )
    )


def replay_plateau(
    losses: DataFrame, params: DataFrame, block_bits: int = STEP_BLOCK_BITS
) -> DataFrame:
    """Return each run's learning rate after every step and whether it was reduced at that step.

    Runs without a valid ``learning_rate`` are excluded.
    """
    initial_lrs = _positive_param(params, "learning_rate", parse_decimal)

    def update_state(state: Column, point: Column) -> Column:
        improved = point.val_loss < state.best_loss * (1 - schedule.PLATEAU_THRESHOLD)
        on_plateau = ~improved & (state.misses >= schedule.PLATEAU_PATIENCE)
        reduced_lr = state.lr * schedule.PLATEAU_FACTOR
        should_reduce = on_plateau & (state.lr - reduced_lr > schedule.MIN_RATE_CHANGE)
        return record(
            best_loss=when(improved, point.val_loss).otherwise(state.best_loss),
            misses=when(improved | on_plateau, 0).otherwise(state.misses + 1),
            lr=when(should_reduce, reduced_lr).otherwise(state.lr),
            # A double can be halved only about a thousand times, which bounds the size of this array.
            reduced_at=when(
                should_reduce, array_append(state.reduced_at, point.step)
            ).otherwise(state.reduced_at),
        )

    empty_steps = array().cast("array<int>")
    init_state = record(
        best_loss=lit(math.inf),
        misses=lit(0),
        lr=col("learning_rate"),
        reduced_at=empty_steps,
    )
    steps = _fold_pages(
        losses,
        lambda pages: pages.join(initial_lrs, "run_id"),
        init_state,
        update_state,
        block_bits,
    ).selectExpr(
        "run_id", "learning_rate", "state.reduced_at", "explode(points.step) AS step"
    )
    n_reductions = expr("size(filter(reduced_at, earlier -> earlier <= step))")
    lr = col("learning_rate") * F.pow(schedule.PLATEAU_FACTOR, n_reductions)
    return steps.select(
        "run_id",
        "step",
        lr.alias("lr"),
        expr("array_contains(reduced_at, step) AS reduced"),
    )


def _positive_param(
    params: DataFrame, name: str, parse: Callable[[Column], Column]
) -> DataFrame:
    values = params.filter(col("param") == name).select(
        "run_id", parse(trim("param_value")).alias(name)
    )
    return values.filter(col(name) > 0)


def _paginate(losses: DataFrame, block_bits: int) -> tuple[DataFrame, int]:
    """Split each run's history into pages of fewer than ``2 ** (block_bits + 1)`` sorted ``points``.

    Pages are numbered consecutively from 0. Step blocks are packed into pages by row count, so sparse
    step numbers do not create extra pages. Returns the pages and the maximum page count of any run.
    """
    observation = Observation()
    grouped = losses.groupBy("run_id", shiftright("step", block_bits).alias("block"))
    blocks = grouped.agg(
        expr("sort_array(collect_list(struct(step, val_loss))) AS points"),
        count("*").alias("n"),
    )
    blocks = checkpoint(
        blocks.observe(observation, expr("min(block) < max(block) AS several_blocks"))
    )
    if not observation.get["several_blocks"]:
        return (
            blocks.selectExpr(
                "run_id", "0 AS page", "n AS n_steps", "true AS is_last", "points"
            ),
            1,
        )

    run_window = Window.partitionBy("run_id").orderBy("block")
    page = shiftright(F.sum("n").over(run_window) - col("n"), block_bits)
    n_steps = F.sum("n").over(whole(run_window))
    is_last = col("page") == F.max("page").over(whole(run_window))
    layout = (
        blocks.drop("points")
        .withColumn("page", page)
        .withColumns({"n_steps": n_steps, "is_last": is_last})
    )
    blocks_by_page = blocks.join(layout, ["run_id", "block"]).groupBy(
        "run_id", "page", "n_steps", "is_last"
    )
    pages = materialize_to_parquet(
        blocks_by_page.agg(expr("sort_array(flatten(collect_list(points))) AS points"))
    )
    return pages, pages.agg(F.max("page")).first()[0] + 1


def _fold_pages(
    losses: DataFrame,
    with_settings: Callable[[DataFrame], DataFrame],
    init_state: Column,
    update_state: Callable[[Column, Column], Column],
    block_bits: int,
) -> DataFrame:
    """Fold each run's pages in order, returning every page with its run's settings and the ``state`` after it."""
    pages, n_pages = _paginate(losses, block_bits)
    page_df = with_settings(pages.filter("page = 0")).withColumn("state", init_state)
    state_cols = [
        "run_id",
        *[name for name in page_df.columns if name not in pages.columns],
    ]
    folded = []
    for page in range(1, n_pages):
        folded.append(
            materialize_to_parquet(
                page_df.withColumn("state", aggregate("points", "state", update_state))
            )
        )
        page_df = pages.filter(col("page") == page).join(
            folded[-1].filter("NOT is_last").select(*state_cols), "run_id"
        )
    return reduce(
        DataFrame.unionByName,
        folded,
        page_df.withColumn("state", aggregate("points", "state", update_state)),
    )
