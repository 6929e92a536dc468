"""Jobs that profile the raw applicant data: statistics, distributions, outliers and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, row_number

from sparkscore.operators import profiling
from sparkscore.operators.approx_correlation import approx_spearman
from sparkscore.operators.cleaning import with_synthetic_sex
from sparkscore.operators.correlation import (
    CorrelationMatrix,
    label_correlations,
    pearson,
    spearman,
)
from sparkscore.operators.ranks import ValueRanks
from sparkscore.runtime import run_concurrently, create_local_dataframe
from sparkscore.schema import DATASETS, FEATURES, LATE_COUNTS, MEASURES
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import read_table_with_inferred_schema, read_applicants

PROFILE_COLUMNS = ("target", *MEASURES)
CORRELATION_COLUMNS = ("target", *FEATURES)
OUTLIER_COLUMNS = ("util", "debt_ratio", "income", "dependents", *LATE_COUNTS)
CORRELATION_METHODS = ("pearson", "spearman")

PREVIEW_ROWS = 5


def profile_applicants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute row counts, null counts and descriptive statistics for each column of the raw training and test tables.

    Also writes ``overview`` (shapes, preview rows and a schema comparison), ``label_counts``,
    ``age_histogram``, ``age_density`` and ``pearson_matrix``. Missing columns are treated as all null.
    """
    out = Outputs.of(spark, out_dir, "profile_applicants")
    tables = {
        dataset: read_applicants(spark, data_dir, dataset) for dataset in DATASETS
    }
    train = tables["train"]

    def describe(dataset: str) -> DataFrame:
        missing = {
            name: lit(None).cast("double")
            for name in PROFILE_COLUMNS
            if name not in tables[dataset].columns
        }
        stats = profiling.describe(
            tables[dataset].withColumns(missing), PROFILE_COLUMNS
        )
        return stats.select(lit(dataset).alias("dataset"), "*")

    def write_overview() -> None:
        shapes = {dataset: _shape_and_preview(df) for dataset, df in tables.items()}
        out.json("overview", shapes | profiling.compare_schemas(train, tables["test"]))

    train_profile, test_profile, *_ = run_concurrently(
        spark,
        *[partial(describe, dataset) for dataset in DATASETS],
        write_overview,
        lambda: out.report(
            "label_counts",
            train.groupBy("target").agg(count("*").alias("n")),
            ["target"],
        ),
        lambda: out.report(
            "age_histogram", profiling.histogram(train, "age"), ["bin_no"]
        ),
        lambda: out.report(
            "age_density", profiling.density(train, "age"), ["point_no"]
        ),
        lambda: _correlate_and_report(train, "pearson", out),
    )
    return train_profile.unionByName(test_profile)


def profile_numeric_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = ("score_requests", "holdout_scores"),
    exclude_cols: Sequence[str] = ("request_id", "batch_id", "row_id"),
) -> DataFrame:
    """Profile each numeric column in tables of any schema, including its strongest correlation with another column.

    Non-finite values are ignored. Writes ``<table>_columns`` (the type and null count of every column) and
    ``<table>_pearson_matrix``.
    """
    out = Outputs.of(spark, out_dir, "profile_numeric_columns")

    def profile(name: str) -> DataFrame:
        table_profile = profiling.profile_table(
            read_table_with_inferred_schema(spark, data_dir, name), exclude_cols
        )
        out.json(f"{name}_columns", table_profile.columns)
        _report_matrix(f"{name}_pearson_matrix", table_profile.correlations, out)
        return table_profile.statistics.select(lit(name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(profile, name) for name in tables]),
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of raw applicant age with 30 equal-width bins."""
    return profiling.histogram(read_applicants(spark, data_dir, "train"), "age")


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of raw applicant age at 200 points, including values scaled to overlay the histogram."""
    return profiling.density(read_applicants(spark, data_dir, "train"), "age")


def approx_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each raw measure's clipping bounds, quartiles and median with sketches accurate to ``rank_error``."""
    train = read_applicants(spark, data_dir, "train", spread=True)
    return profiling.sketch_percentiles(
        train, MEASURES, (1, 25, 50, 75, 99), rank_error
    )


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applicants on each raw measure across the training table, assigning ties their average rank."""
    train = read_applicants(spark, data_dir, "train", spread=True).select(
        "row_id", *MEASURES
    )
    ranked = ValueRanks(train, MEASURES).join_all(train, "row_id")
    return ranked.selectExpr(
        "row_id", *[f"{name}_ranks.overall AS {name}_rank" for name in MEASURES]
    )


def pearson_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute Pearson correlations of raw numeric columns, dropping nulls pairwise. Writes the square matrix."""
    out = Outputs.of(spark, out_dir, "pearson_matrix")
    return _correlate_and_report(
        _read_train_with_sex(spark, data_dir, spread=False), "pearson", out
    ).long(spark)


def spearman_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute Spearman correlations of raw numeric columns, re-ranking for each pair. Writes the square matrix."""
    out = Outputs.of(spark, out_dir, "spearman_matrix")
    return _correlate_and_report(
        _read_train_with_sex(spark, data_dir), "spearman", out
    ).long(spark)


def approx_spearman_matrix(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Approximate Spearman correlations to within ``tolerance``, for tables too large to rank exactly."""
    return approx_spearman(
        _read_train_with_sex(spark, data_dir, spread=False),
        CORRELATION_COLUMNS,
        "row_id",
        tolerance,
    ).long(spark)


def target_correlation_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten raw features most strongly correlated with default, for both Pearson and Spearman."""
    return _rank_by_abs_correlation(
        label_correlations(_read_train_with_sex(spark, data_dir), FEATURES, "target")
    ).filter("place <= 10")


def outlier_association_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each raw feature's tail percentiles, severe-outlier flag and correlations with default.

    Also writes both correlation matrices, both lists of correlations with the target (strongest first),
    and ``applicants_with_sex``.
    """
    out = Outputs.of(spark, out_dir, "outlier_association_report")
    train = _read_train_with_sex(spark, data_dir)
    *matrices, limits, _ = run_concurrently(
        spark,
        *[
            partial(_correlate_and_report, train, method, out)
            for method in CORRELATION_METHODS
        ],
        lambda: profiling.outlier_limits(train, OUTLIER_COLUMNS),
        lambda: out.table("applicants_with_sex", train),
    )
    rows = [
        (name, *[matrix.corr(name, "target") for matrix in matrices])
        for name in FEATURES
    ]
    correlations = create_local_dataframe(
        spark, rows, "feature string, pearson double, spearman double"
    )

    def write_ranking(method: str) -> None:
        ranked = (
            _rank_by_abs_correlation(correlations)
            .filter(col("method") == method)
            .drop("method")
        )
        out.report(f"{method}_with_target", ranked, ["place"])

    run_concurrently(
        spark, *[partial(write_ranking, method) for method in CORRELATION_METHODS]
    )
    return limits.join(correlations, "feature", "right")


def severe_outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicants and raw values flagged as severe outliers (above five times the 99th percentile)."""
    return profiling.find_severe_outliers(
        read_applicants(spark, data_dir, "train"), OUTLIER_COLUMNS, "row_id"
    )


def _read_train_with_sex(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    return with_synthetic_sex(
        read_applicants(spark, data_dir, "train", spread), "train"
    )


def _shape_and_preview(df: DataFrame) -> dict:
    first_rows = [row.asDict() for row in df.orderBy("row_id").take(PREVIEW_ROWS)]
    return {
        "n_rows": df.count(),
        "n_columns": len(df.columns),
        "first_rows": first_rows,
    }


def _correlate_and_report(
    train: DataFrame, method: str, out: Outputs
) -> CorrelationMatrix:
    columns = [name for name in CORRELATION_COLUMNS if name in train.columns]
    matrix = (
        pearson(train, columns)
        if method == "pearson"
        else spearman(train, columns, "row_id")
    )
    _report_matrix(f"{method}_matrix", matrix, out)
    return matrix


def _report_matrix(name: str, matrix: CorrelationMatrix, out: Outputs) -> None:
    labels = lit(list(matrix.columns)).cast("array<string>")
    out.report(
        name, matrix.wide(out.spark), [array_position(labels, col(matrix.label_column))]
    )


def _rank_by_abs_correlation(correlations: DataFrame) -> DataFrame:
    """Rank features by absolute correlation per method, rounding so floating-point noise does not break ties."""
    stacked = correlations.unpivot(
        "feature", list(CORRELATION_METHODS), "method", "corr_with_target"
    )
    abs_corr = F.round(F.abs("corr_with_target"), 12)
    rank = row_number().over(
        Window.partitionBy("method").orderBy(abs_corr.desc_nulls_last(), "feature")
    )
    return stacked.select("method", rank.alias("place"), "feature", "corr_with_target")
