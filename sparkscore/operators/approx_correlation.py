"""Approximate rank correlations with a guaranteed error bound, using scans instead of sorts or joins.

Each column is split into about two thousand buckets, and each value is assigned its bucket's average rank.
The bucket counts bound the resulting correlation error, and pairs whose bound exceeds the tolerance are
computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkscore.operators.columns import as_matrix
from sparkscore.operators.correlation import (
    CorrelationMatrix,
    all_pairs,
    compute_correlations,
    spearman,
)

N_CUTS = 1_024
# Even buckets hold values between cut points and odd buckets hold values equal to one, which isolates heavy ties.
N_BUCKETS = 2 * N_CUTS + 1
MISSING_BUCKET = N_BUCKETS

# Sample size for choosing cut points. Counts, ranks and correlations use every row.
SAMPLE_ROWS = 20_000


def approx_spearman(
    df: DataFrame, columns: Sequence[str], row_key: str, tolerance: float = 0.01
) -> CorrelationMatrix:
    """Approximate ``spearman`` with an absolute error of at most ``tolerance``. Counts and nulls are exact."""
    values_df = df.select(*columns)
    cut_points = _compute_cut_points(values_df)
    counts = _bucket_counts(values_df, cut_points)
    ranks = np.cumsum(counts, axis=2) - (counts - 1) / 2
    ranks = np.pad(ranks, ((0, 0), (0, 0), (0, 1)), constant_values=np.nan)

    pairs = all_pairs(columns)
    pair_indices = [(columns.index(x), columns.index(y)) for x, y in pairs]

    def iter_rank_series(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets = _bucketize(matrix, cut_points)
        return (
            (ranks[i, j][buckets[i]], ranks[j, i][buckets[j]]) for i, j in pair_indices
        )

    cells = compute_correlations(values_df, pairs, iter_rank_series)

    angles = _max_rank_angles(counts)
    fallback_cols = [
        name
        for name, bounds in zip(columns, angles + angles.T)
        if bounds.max() > tolerance
    ]
    if fallback_cols:
        cells |= spearman(df, fallback_cols, row_key).cells
    return CorrelationMatrix(columns, cells)


def _compute_cut_points(df: DataFrame) -> list[np.ndarray]:
    sample = df.sample(
        fraction=min(1.0, SAMPLE_ROWS / max(df.count(), 1)), seed=0
    ).toArrow()
    cut_points = []
    for column in as_matrix(sample.columns):
        sorted_values = np.sort(column[~np.isnan(column)])
        cut_points.append(np.unique(sorted_values[:: len(sorted_values) // N_CUTS + 1]))
    return cut_points


def _bucketize(matrix: np.ndarray, cut_points: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.where(
            np.isnan(column),
            MISSING_BUCKET,
            edges.searchsorted(column, "left") + edges.searchsorted(column, "right"),
        )
        for column, edges in zip(matrix, cut_points)
    ]


def _bucket_counts(df: DataFrame, cut_points: list[np.ndarray]) -> np.ndarray:
    """Return ``counts[i, j, bucket]``, the number of rows with column i in that bucket and column j not missing."""
    shape = (len(cut_points), len(cut_points), N_BUCKETS + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The diagonal counts all rows. Other cells count only rows missing column j, which keeps the output sparse.
        counts = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            buckets = _bucketize(as_matrix(batch), cut_points)
            missing_indices = [
                np.flatnonzero(column == MISSING_BUCKET) for column in buckets
            ]
            for i, j in np.ndindex(shape[:2]):
                counts[i, j] += np.bincount(
                    buckets[i] if i == j else buckets[i][missing_indices[j]],
                    minlength=shape[2],
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_cells, counts.flat[nonzero_cells]], ["cell", "n"]
        )

    cell_totals = (
        df.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    merged_counts = np.zeros(shape)
    merged_counts.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    diagonal = np.diag_indices(len(cut_points))
    bucket_totals = merged_counts[diagonal]
    merged_counts[diagonal] = 0
    return (bucket_totals[:, None] - merged_counts)[:, :, :N_BUCKETS]


def _max_rank_angles(counts: np.ndarray) -> np.ndarray:
    """Compute an upper bound on the angle between each column's exact and bucketed rank vectors.

    Bucketed ranks are the projection of the exact ranks onto the buckets; the variance lost is greatest
    when all values between two cut points are distinct. A correlation is the cosine of the angle between two
    rank vectors, so its error is at most the sum of their two angles.
    """
    interval_counts = counts[:, :, ::2]
    lost_variance = (interval_counts**3 - interval_counts).sum(axis=2)
    retained_variance = counts.sum(axis=2) ** 3 - (counts**3).sum(axis=2)
    return np.arctan2(np.sqrt(lost_variance), np.sqrt(np.maximum(retained_variance, 0)))
