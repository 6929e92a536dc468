"""Pearson and Spearman correlations with pairwise deletion of missing values."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr

from sparkscore.operators.columns import as_matrix, stack_non_missing
from sparkscore.operators.ranks import BY_VALUE, ValueRanks, average_rank
from sparkscore.runtime import broadcast, collect_tuples, create_local_dataframe
from sparkscore.schema import double_columns_ddl

Pair = tuple[str, str]
# Maps a batch (one matrix row per column) to the two series of each pair. NaN marks a missing value.
PairSeries = Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]

_MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
)


@dataclass(frozen=True)
class CorrelationMatrix:
    """The pairwise-complete row count and correlation (``None`` if undefined) for each unordered column pair."""

    columns: Sequence[str]
    cells: Mapping[Pair, tuple[int, float | None]]

    def cell(self, col1: str, col2: str) -> tuple[int, float | None]:
        """Return the row count and correlation of two columns, given in either order."""
        n_pairs, corr = self.cells.get((col1, col2)) or self.cells.get(
            (col2, col1), (0, None)
        )
        return n_pairs, 1.0 if col1 == col2 and corr is not None else corr

    def corr(self, col1: str, col2: str) -> float | None:
        """Return the correlation of two columns."""
        return self.cell(col1, col2)[1]

    def long(self, spark: SparkSession) -> DataFrame:
        """Return the matrix in long format, with one row per ordered pair, including the diagonal."""
        rows = [(*pair, *self.cell(*pair)) for pair in product(self.columns, repeat=2)]
        return create_local_dataframe(
            spark, rows, "row_col string, col_col string, n_pairs bigint, corr double"
        )

    def wide(self, spark: SparkSession) -> DataFrame:
        """Return the matrix in wide format, with a row label column."""
        rows = [
            (col1, *[self.corr(col1, col2) for col2 in self.columns])
            for col1 in self.columns
        ]
        cells_ddl = "".join(f", cell_{i} double" for i in range(len(self.columns)))
        return create_local_dataframe(spark, rows, f"row_col string{cells_ddl}").toDF(
            self.label_column, *self.columns
        )

    @property
    def label_column(self) -> str:
        """The name of the row label column in wide format, chosen not to collide with any correlated column."""
        existing_names = {name.lower() for name in self.columns}
        return next(
            name for n in count() if (name := "row_col" + "_" * n) not in existing_names
        )

    def strongest(self, column: str) -> float | None:
        """Return the maximum absolute correlation between ``column`` and any other column."""
        correlations = [
            self.corr(column, other) for other in self.columns if other != column
        ]
        return max(
            (abs(corr) for corr in correlations if corr is not None), default=None
        )

    def named(self, names: Sequence[str]) -> CorrelationMatrix:
        """Return a copy of the matrix with its columns renamed."""
        rename_map = dict(zip(self.columns, names))
        return CorrelationMatrix(
            names,
            {
                (rename_map[x], rename_map[y]): cell
                for (x, y), cell in self.cells.items()
            },
        )


def all_pairs(columns: Sequence[str]) -> list[Pair]:
    """Return all unordered column pairs, including self-pairs."""
    return list(combinations_with_replacement(columns, 2))


def pearson(df: DataFrame, columns: Sequence[str]) -> CorrelationMatrix:
    """Compute Pearson correlations for all column pairs in a single scan."""
    pairs = all_pairs(columns)
    return CorrelationMatrix(
        columns,
        compute_correlations(
            df.select(*columns), pairs, _column_pair_series(columns, pairs)
        ),
    )


def spearman(df: DataFrame, columns: Sequence[str], row_key: str) -> CorrelationMatrix:
    """Compute Spearman correlations for all column pairs, ranking only the rows where both values are present.

    Each column needs one ranking per column with missing values and one for all complete columns, not one per pair.
    """
    is_present = {
        name: expr(f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)") for name in columns
    }
    is_complete = df.agg(*[bool_and(is_present[name]) for name in columns]).first()
    subset_by_column = {
        name: "overall" if is_complete[i] else f"with_{i}"
        for i, name in enumerate(columns)
    }
    subset_filters = {
        subset: is_present[name]
        for name, subset in subset_by_column.items()
        if subset != "overall"
    }
    ranks = ValueRanks(df, columns, subset_filters)
    small_cols = ranks.small
    large_cols = ranks.large
    n_subsets = len(ranks.subsets)
    pairs = all_pairs(columns)
    subset_index = {
        name: ranks.subsets.index(subset) for name, subset in subset_by_column.items()
    }

    # Each batch holds the values of small_cols, ranked by broadcast lookup, followed by the joined ranks of large_cols.
    def iter_rank_series(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        values, joined_ranks = np.split(matrix, [len(small_cols)])
        ranks_by_column = dict(
            zip(large_cols, joined_ranks.reshape(-1, n_subsets, matrix.shape[1]))
        )
        for name, column in zip(small_cols, values):
            lookup = rank_lookups.value[name]
            ranks_by_column[name] = lookup[1:].take(
                lookup[0].searchsorted(column), axis=1
            )
        return (
            (ranks_by_column[x][subset_index[y]], ranks_by_column[y][subset_index[x]])
            for x, y in pairs
        )

    large_rank_exprs = [
        f"`{name}_ranks`.{subset} AS `{name}_{subset}`"
        for name in large_cols
        for subset in ranks.subsets
    ]
    joined_df = ranks.join_large(df, row_key).select(
        *small_cols, *map(expr, large_rank_exprs)
    )
    with broadcast(df.sparkSession, ranks.small_arrays()) as rank_lookups:
        return CorrelationMatrix(
            columns, compute_correlations(joined_df, pairs, iter_rank_series)
        )


def label_correlations(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the ``pearson`` and ``spearman`` correlation of each ``feature`` with a binary (0/1) label.

    Both are derived from row and positive counts per distinct value, which avoids joining ranks back to the rows.
    """
    values_df = stack_non_missing(
        df.filter(col(label_col).isin(0, 1)), columns, label_col
    )
    counts_df = values_df.groupBy("column_no", "value").agg(
        F.count("*").alias("n"), F.sum(label_col).alias("pos")
    )
    totals = {"n_all": "n", "n_pos": "pos", "value_sum": expr("n * value")}
    centred_df = BY_VALUE.accumulate(
        BY_VALUE.cut(counts_df, like=values_df), {"up_to": "n"}, totals
    ).withColumns(
        {
            "pearson": expr("value - value_sum / n_all"),
            "spearman": average_rank("up_to", "n") - expr("(n_all + 1) / 2"),
        }
    )

    def build_corr_expr(deviation_col: str) -> Column:
        numerator = f"sum({deviation_col} * (pos - n * (n_pos / n_all)))"
        denominator_squared = f"sum(n * {deviation_col} * {deviation_col}) * sum(pos) * (sum(n - pos) / sum(n))"
        return expr(
            f"CASE WHEN count(*) > 1 THEN try_divide({numerator}, sqrt({denominator_squared})) END"
        ).alias(deviation_col)

    corr_df = centred_df.groupBy("column_no").agg(
        build_corr_expr("pearson"), build_corr_expr("spearman")
    )
    corrs_by_column = {
        columns[column_no]: corrs for column_no, *corrs in collect_tuples(corr_df)
    }
    rows = [(name, *corrs_by_column.get(name, (None, None))) for name in columns]
    return create_local_dataframe(
        df.sparkSession, rows, "feature string, pearson double, spearman double"
    )


def compute_correlations(
    df: DataFrame, pairs: Sequence[Pair], get_pair_series: PairSeries
) -> dict[Pair, tuple[int, float | None]]:
    """Compute the row count and Pearson correlation for each pair with at least one complete row.

    With SQL aggregates, just twelve columns need about a thousand buffer fields, far above the limit for
    whole-stage code generation. Instead, each task reduces its Arrow batches to centred moments,
    and Spark merges these small partial aggregates for each pair.
    """

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_moments = [
            [_compute_moments(x, y) for x, y in get_pair_series(as_matrix(batch))]
            for batch in batches
        ]
        if batch_moments:
            yield pa.record_batch(
                [np.arange(len(pairs)), *_merge_moments(np.array(batch_moments))],
                ["pair_no", *_MOMENTS],
            )

    moments_df = df.mapInArrow(
        compute_partition_moments, f"pair_no bigint, {double_columns_ddl(_MOMENTS)}"
    ).filter("n > 0")
    pair_window = Window.partitionBy("pair_no")
    deltas_df = moments_df.withColumns(
        {
            f"d{side}": col(f"mean_{side}")
            - expr(f"sum(n * mean_{side})").over(pair_window)
            / F.sum("n").over(pair_window)
            for side in "xy"
        }
    )
    corr = "try_divide(sum(xy + n * dx * dy), sqrt(sum(xx + n * dx * dx)) * sqrt(sum(yy + n * dy * dy)))"
    both_non_constant = "min(min_x) < max(max_x) AND min(min_y) < max(max_y)"
    corr_df = deltas_df.groupBy("pair_no").agg(
        F.sum("n").cast("bigint"),
        expr(f"CASE WHEN {both_non_constant} THEN {corr} END"),
    )
    return {
        pairs[i]: (n, None if r is None else float(np.clip(r, -1, 1)))
        for i, n, r in collect_tuples(corr_df)
    }


def _column_pair_series(columns: Sequence[str], pairs: Sequence[Pair]) -> PairSeries:
    pair_indices = [(columns.index(x), columns.index(y)) for x, y in pairs]
    return lambda matrix: ((matrix[i], matrix[j]) for i, j in pair_indices)


def _compute_moments(x: np.ndarray, y: np.ndarray) -> tuple:
    missing = np.isnan(x) | np.isnan(y)
    if missing.any():
        x, y = x[~missing], y[~missing]
    if not len(x):
        return 0, 0, 0, 0, 0, 0, np.inf, np.inf, -np.inf, -np.inf
    mean_x, mean_y = x.mean(), y.mean()
    dx, dy = x - mean_x, y - mean_y
    return (
        len(x),
        mean_x,
        mean_y,
        dx @ dx,
        dy @ dy,
        dx @ dy,
        x.min(),
        y.min(),
        x.max(),
        y.max(),
    )


def _merge_moments(batch_moments: np.ndarray) -> list[np.ndarray]:
    """Merge ``batch_moments[batch, pair, moment]`` across batches (Chan, Golub and LeVeque, 1979)."""
    n, mean_x, mean_y, xx, yy, xy, min_x, min_y, max_x, max_y = batch_moments.transpose(
        2, 0, 1
    )
    weights = n / np.maximum(n.sum(0), 1)
    pooled_mean_x = (weights * mean_x).sum(0)
    pooled_mean_y = (weights * mean_y).sum(0)
    dx = mean_x - pooled_mean_x
    dy = mean_y - pooled_mean_y
    second_moments = [
        (xx + n * dx * dx).sum(0),
        (yy + n * dy * dy).sum(0),
        (xy + n * dx * dy).sum(0),
    ]
    return [
        n.sum(0),
        pooled_mean_x,
        pooled_mean_y,
        *second_moments,
        min_x.min(0),
        min_y.min(0),
        max_x.max(0),
        max_y.max(0),
    ]
