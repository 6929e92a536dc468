"""Jobs that ingest applicant CSV extracts.

Headers must use the project's column names. With ``export_headers``, the public export's headers are also accepted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sparkscore.operators.columns import as_doubles
from sparkscore.operators.merging import last_per_key, upsert
from sparkscore.runtime import run_concurrently, materialize_to_parquet
from sparkscore.schema import DATASETS, MEASURES
from sparkscore.sources import extracts
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.snapshots import SnapshotTable
from sparkscore.sources.tables import read_applicants, read_table


def ingest_applicant_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_headers: bool = False,
) -> DataFrame:
    """Parse the raw extract lines into a typed table and quarantine those that do not match the applicant schema.

    Writes ``applicants`` and ``quarantine``, overwriting any previous load. Returns ``applicants``.
    """
    outputs = Outputs.of(spark, out_dir, "ingest_applicant_csv")
    parsed_df = _parse_and_materialize(
        _read_applicant_lines(spark, data_dir, export_headers)
    )
    applicants_df, _ = run_concurrently(
        spark,
        lambda: outputs.table("applicants", extracts.select_valid_rows(parsed_df)),
        lambda: outputs.table("quarantine", extracts.select_invalid_lines(parsed_df)),
    )
    return applicants_df


def compare_extract_schemas(
    spark: SparkSession, data_dir: str, export_headers: bool = False
) -> DataFrame:
    """Infer the schemas of the training and test extracts and compare them column by column."""
    types_df = extracts.infer_column_types(
        _read_applicant_lines(spark, data_dir, export_headers)
    )
    by_column = types_df.filter(col("dataset").isin(*DATASETS)).groupBy("column_name")
    aggs = [
        F.max(when(col("dataset") == name, col("column_type"))).alias(f"{name}_type")
        for name in DATASETS
    ]
    return by_column.agg(*aggs).selectExpr(
        "*",
        "test_type IS NULL AS only_in_train",
        "coalesce(train_type = test_type, false) AS same_type",
    )


def upsert_applicant_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_headers: bool = False,
) -> DataFrame:
    """Upsert the latest extract record for each applicant into copies of both applicant tables.

    The copies are stored in ``out_dir``, which other jobs can then use as their data directory. Each is updated
    atomically, so rerunning an interrupted job neither loses nor duplicates rows. Invalid lines are written to
    ``quarantine``. Returns the union of both tables with each applicant's ``outcome``.
    """
    outputs = Outputs.of(spark, out_dir, "upsert_applicant_extracts")
    parsed_df = _parse_and_materialize(
        _read_applicant_lines(spark, data_dir, export_headers)
    )

    def upsert_dataset(dataset: str) -> DataFrame:
        base_df = as_doubles(
            read_applicants(spark, data_dir, dataset), MEASURES
        ).select(*extracts.APPLICANT_COLUMNS)
        incoming_df = extracts.select_valid_rows(parsed_df).filter(
            col("dataset") == dataset
        )
        updates_df = last_per_key(incoming_df, ["row_id"], ["file_name", "line_no"])
        table = SnapshotTable(spark, outputs.path(f"applicants_{dataset}"))
        merged_df = table.replace(upsert(table.read(base_df), updates_df, ["row_id"]))
        return merged_df.select(lit(dataset).alias("dataset"), "*")

    train_df, test_df, _ = run_concurrently(
        spark,
        *[partial(upsert_dataset, dataset) for dataset in DATASETS],
        lambda: outputs.table("quarantine", extracts.select_invalid_lines(parsed_df)),
    )
    return train_df.unionByName(test_df)


def _read_applicant_lines(
    spark: SparkSession, data_dir: str, export_headers: bool
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "applicant_lines", spread=True)
    return extracts.normalize_export_headers(lines_df) if export_headers else lines_df


def _parse_and_materialize(lines_df: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        extracts.parse_lines(lines_df).drop("names", "fields")
    )
