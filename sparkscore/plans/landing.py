"""Jobs that load directories of raw files into landing tables for downstream jobs.

Every file, including empty and hidden ones, is either loaded or listed with its error in ``unreadable_<table>``.
Reloading a directory overwrites its table, so reruns do not create duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sparkscore.runtime import arrow_schema, to_arrow_table, run_concurrently
from sparkscore.schema import DATASETS
from sparkscore.sources import folders
from sparkscore.sources.outputs import Outputs

_DIGEST_SCHEMA = "file_path string, dataset string, n_bytes bigint, content_md5 string"


def land_extracts(
    spark: SparkSession, source_dir: str, out_dir: str, dataset: str | None = None
) -> DataFrame:
    """Load a directory of applicant CSV extracts into ``applicant_lines`` as numbered lines.

    Each file is assigned to ``dataset`` if given, otherwise to the first of ``train`` and ``test`` that appears as a
    whole word in its name. Files matching neither are loaded without a dataset, and ingestion quarantines their lines.
    """
    if dataset not in (None, *DATASETS):
        raise ValueError(f"the dataset must be one of {', '.join(DATASETS)}")
    dataset_col = (
        lit(dataset) if dataset else folders.dataset_from_path(col("path"))
    ).alias("dataset")
    columns = [
        col("path").alias("file_name"),
        "line_no",
        dataset_col,
        "line_text",
        "line_end",
    ]
    return _write_landed_table(
        folders.read_lines(spark, source_dir), columns, "applicant_lines", out_dir
    )


def land_uploads(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Load a directory of CSV files uploaded for scoring into ``upload_files``.

    ``upload_id`` is a hash of the file path and modification time, so it is stable across reruns.
    """
    upload_id_expr = "xxhash64(path, modified) AS upload_id"
    columns = [
        upload_id_expr,
        "path AS file_name",
        "modified AS uploaded_at",
        "text AS csv_text",
    ]
    return _write_landed_table(
        folders.read_texts(spark, source_dir),
        map(expr, columns),
        "upload_files",
        out_dir,
    )


def land_tracking_folder(
    spark: SparkSession, source_dir: str, out_dir: str
) -> DataFrame:
    """Load the text files of an experiment-tracking directory into ``run_files``."""
    columns = ["path AS file_path", "text AS file_text"]
    return _write_landed_table(
        folders.read_texts(spark, source_dir), map(expr, columns), "run_files", out_dir
    )


def land_raw_folders(
    spark: SparkSession,
    extracts_dir: str,
    uploads_dir: str,
    tracking_dir: str,
    out_dir: str,
) -> DataFrame:
    """Load all three source directories and return each file's size and MD5, computed from the landing tables."""
    lines_df, uploads_df, run_files_df = run_concurrently(
        spark,
        partial(land_extracts, spark, extracts_dir, out_dir),
        partial(land_uploads, spark, uploads_dir, out_dir),
        partial(land_tracking_folder, spark, tracking_dir, out_dir),
    )
    return (
        _compute_file_digests(lines_df)
        .selectExpr("'extracts' AS folder", "*")
        .union(
            uploads_df.selectExpr(
                "'uploads'",
                "file_name",
                "NULL",
                "octet_length(csv_text)",
                "md5(csv_text)",
            )
        )
        .union(
            run_files_df.selectExpr(
                "'tracking'",
                "file_path",
                "NULL",
                "octet_length(file_text)",
                "md5(file_text)",
            )
        )
    )


def _write_landed_table(
    result: folders.FolderReadResult,
    columns: Iterable[Column | str],
    name: str,
    out_dir: str,
) -> DataFrame:
    outputs = Outputs.of(result.rows.sparkSession, out_dir, f"landing {name}")
    outputs.table(f"unreadable_{name}", result.unreadable)
    return outputs.table(name, result.rows.select(*columns))


def _compute_file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute each file's size and MD5. MD5 is sequential, so one task streams a file's lines in constant memory."""
    schema = arrow_schema(_DIGEST_SCHEMA)

    def hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_key, file_rows in groupby(rows, lambda row: row[:2]):
            md5 = hashlib.md5(usedforsecurity=False)
            n_bytes = 0
            for *_, line in file_rows:
                md5.update(line)
                n_bytes += len(line)
            yield from to_arrow_table(
                [(*file_key, n_bytes, md5.hexdigest())], schema
            ).to_batches()

    sorted_df = lines_df.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    raw_lines_df = sorted_df.selectExpr(
        "file_name", "dataset", "binary(line_text || line_end) AS line"
    )
    return raw_lines_df.mapInArrow(hash_files, _DIGEST_SCHEMA)
