"""Descriptive statistics, histograms, density estimates and outlier limits for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    isnan,
    isnull,
    least,
    lit,
    sequence,
    stddev_samp,
)
from pyspark.sql.types import NumericType

from sparkscore.functions.numeric import finite_or_null, fill_null
from sparkscore.operators.columns import literal_at, stack_non_missing
from sparkscore.operators.correlation import CorrelationMatrix, pearson
from sparkscore.operators.quantiles import exact_percentiles
from sparkscore.runtime import run_concurrently, collect_tuples, create_local_dataframe
from sparkscore.schema import double_columns_ddl

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

# A value is a severe outlier if it exceeds this multiple of its column's 99th percentile.
SEVERE_OUTLIER_FACTOR = 5

QUARTILES = (0.25, 0.5, 0.75)
_STATISTICS = double_columns_ddl(
    ["mean", "std", "min_value", "p25", "p50", "p75", "max_value"]
)


class Moments(NamedTuple):
    """Summary statistics for a column, excluding nulls and NaN. ``std`` is the sample standard deviation."""

    n: int = 0
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute ``Moments`` for all ``columns`` in a single scan."""
    agg_exprs = [
        agg_func("value") for agg_func in (count, avg, stddev_samp, F.min, F.max)
    ]
    stats_rows = collect_tuples(
        stack_non_missing(df, columns).groupBy("column_no").agg(*agg_exprs)
    )
    return dict.fromkeys(columns, Moments()) | {
        columns[column_no]: Moments(*stats) for column_no, *stats in stats_rows
    }


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, mean, sample standard deviation, min, max and exact quartiles."""
    n_rows, moments, quartiles = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: compute_moments(df, columns),
        lambda: exact_percentiles(df, columns, QUARTILES),
    )
    stats_rows = [
        (name, n_rows, n_rows - n, mean, std, low, *quartiles[name], high)
        for name, (n, mean, std, low, high) in moments.items()
    ]
    return create_local_dataframe(
        df.sparkSession,
        stats_rows,
        f"column_name string, n_rows bigint, n_null bigint, {_STATISTICS}",
    )


class TableProfile(NamedTuple):
    """Statistics and correlations for numeric columns, plus the type and null count of every column."""

    statistics: DataFrame
    columns: dict[str, dict]
    correlations: CorrelationMatrix


def profile_table(df: DataFrame, exclude_cols: Sequence[str] = ()) -> TableProfile:
    """Detect numeric columns from the schema and compute statistics and correlations over their finite values.

    NaN counts as null, and infinities are counted separately. ``exclude_cols`` report only their type and null count.
    """
    # Use positional aliases so that special characters in column names need no quoting.
    fields = {f"column_{i}": field for i, field in enumerate(df.schema)}
    aliased_df = df.toDF(*fields)
    is_numeric = {
        alias: isinstance(field.dataType, NumericType)
        for alias, field in fields.items()
    }
    profiled_cols = [
        alias
        for alias, field in fields.items()
        if is_numeric[alias] and field.name not in exclude_cols
    ]
    finite_df = aliased_df.select(
        *[
            finite_or_null(col(alias).cast("double")).alias(alias)
            for alias in profiled_cols
        ]
    )
    null_count_exprs = [
        count_if(
            isnull(alias) | isnan(alias) if is_numeric[alias] else isnull(alias)
        ).alias(alias)
        for alias in fields
    ]
    counts, moments, quartiles, corr_matrix = run_concurrently(
        df.sparkSession,
        aliased_df.agg(count("*").alias("n_rows"), *null_count_exprs).first,
        lambda: compute_moments(finite_df, profiled_cols),
        lambda: exact_percentiles(finite_df, profiled_cols, QUARTILES),
        lambda: (
            pearson(finite_df, profiled_cols)
            if profiled_cols
            else CorrelationMatrix([], {})
        ),
    )

    def build_stats_row(alias: str) -> tuple:
        n_finite, mean, std, low, high = moments[alias]
        row_counts = (
            counts.n_rows,
            counts[alias],
            counts.n_rows - counts[alias] - n_finite,
        )
        return (
            fields[alias].name,
            *row_counts,
            mean,
            std,
            low,
            *quartiles[alias],
            high,
            corr_matrix.strongest(alias),
        )

    schema = f"column_name string, n_rows bigint, n_null bigint, n_infinite bigint, {_STATISTICS}, max_abs_corr double"
    return TableProfile(
        create_local_dataframe(
            df.sparkSession, map(build_stats_row, profiled_cols), schema
        ),
        {
            field.name: {"type": field.dataType.simpleString(), "n_null": counts[alias]}
            for alias, field in fields.items()
        },
        corr_matrix.named([fields[alias].name for alias in profiled_cols]),
    )


def sketch_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    relative_error: float,
) -> DataFrame:
    """Compute approximate percentiles from mergeable sketches, with relative rank error at most ``relative_error``."""
    probabilities = [percent / 100 for percent in percents]
    moments, estimates = run_concurrently(
        df.sparkSession,
        lambda: compute_moments(df, columns),
        lambda: df.approxQuantile(list(columns), probabilities, relative_error),
    )
    percentile_rows = [
        (name, percent, moments[name].n, estimate)
        for name, column_estimates in zip(columns, estimates)
        for percent, estimate in zip(
            percents, column_estimates or [None] * len(percents)
        )
    ]
    return create_local_dataframe(
        df.sparkSession,
        percentile_rows,
        "feature string, pct int, n_values bigint, estimate double",
    )


def histogram(df: DataFrame, column: str, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins, including empty bins. The last bin is closed on the right.

    A constant column uses a range of width 1 centred on its value.
    """
    schema = "bin_no int, bin_low double, bin_high double, n bigint"
    n_values, _, _, low, high = compute_moments(df, [column])[column]
    if not n_values:
        return create_local_dataframe(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    # Multiply before dividing so that integers on a bin edge fall into the bin on the right.
    bin_no = least(floor((col("value") - low) * n_bins / (high - low)), lit(n_bins - 1))
    counts = dict(
        collect_tuples(stack_non_missing(df, [column]).groupBy(bin_no).count())
    )
    edges = [low + i * (high - low) / n_bins for i in range(n_bins + 1)]
    return create_local_dataframe(
        df.sparkSession,
        [(i, *edges[i : i + 2], counts.get(i, 0)) for i in range(n_bins)],
        schema,
    )


def density(
    df: DataFrame,
    column: str,
    n_points: int = DENSITY_POINTS,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate using Scott's rule, also scaled to overlay an ``n_bins`` histogram.

    Duplicate values are aggregated first, so the kernel is evaluated once per distinct value and grid point.
    The result is empty if the column has fewer than two distinct values.
    """
    n_values, _, std, low, high = compute_moments(df, [column])[column]
    if low == high:
        return create_local_dataframe(
            df.sparkSession,
            [],
            f"point_no int, {double_columns_ddl([column, 'density', 'scaled_count'])}",
        )
    bandwidth = std * n_values**-0.2
    grid_point = low + col("point_no") * (high - low) / (n_points - 1)
    kernel = exp(-F.pow((grid_point - col("value")) / bandwidth, 2) / 2)
    density_expr = F.sum(col("count") * kernel) / (
        n_values * bandwidth * math.sqrt(2 * math.pi)
    )

    counts_df = stack_non_missing(df, [column]).groupBy("value").count()
    grid_df = counts_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(n_points - 1)))
    )
    density_df = grid_df.groupBy("point_no").agg(density_expr.alias("density"))
    scaled_count = col("density") * (n_values * (high - low) / n_bins)
    return density_df.select(
        "point_no",
        grid_point.alias(column),
        "density",
        scaled_count.alias("scaled_count"),
    )


def outlier_limits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``feature``'s exact 1st and 99th percentiles, its max, and whether the max is a severe outlier."""
    limits = [
        (name, *values)
        for name, values in exact_percentiles(df, columns, (0.01, 0.99, 1.0)).items()
    ]
    limits_df = create_local_dataframe(
        df.sparkSession,
        limits,
        "feature string, p1 double, p99 double, max_value double",
    )
    return limits_df.withColumn(
        "severe",
        fill_null(col("max_value") > SEVERE_OUTLIER_FACTOR * col("p99"), False),
    )


def find_severe_outliers(
    df: DataFrame, columns: Sequence[str], key_col: str
) -> DataFrame:
    """Return one row per severe outlier with the row key, ``feature``, value and the column's 99th percentile."""
    p99 = {
        name: value for name, (value,) in exact_percentiles(df, columns, [0.99]).items()
    }
    # Same condition as the final filter, in a form that lets predicate pushdown skip row groups.
    has_severe_outlier = lit(False)
    for name, value in p99.items():
        if value is not None:
            has_severe_outlier |= col(name) > SEVERE_OUTLIER_FACTOR * value
    values_df = stack_non_missing(
        df.filter(has_severe_outlier), columns, key_col
    ).select(
        key_col,
        literal_at(columns, "string").alias("feature"),
        col("value").alias("feature_value"),
        literal_at(p99.values(), "double").alias("p99"),
    )
    return values_df.filter(col("feature_value") > SEVERE_OUTLIER_FACTOR * col("p99"))


def compare_schemas(train_df: DataFrame, test_df: DataFrame) -> dict:
    """Return the training columns missing from the test schema, and the train and test types of shared columns."""
    test_types = dict(test_df.dtypes)
    return {
        "only_in_train": [name for name in train_df.columns if name not in test_types],
        "common_columns": {
            name: {"train": dtype, "test": test_types[name]}
            for name, dtype in train_df.dtypes
            if name in test_types
        },
    }
