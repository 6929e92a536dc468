"""Lossless readers for folders of raw files.

Spark's built-in sources skip empty files and names that start with a dot or an underscore, and they replace
invalid UTF-8. To avoid this, tasks list and read the files directly, on any file system PyArrow supports.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    posexplode,
    regexp_substr,
    split,
    substring_index,
    when,
)

from sparkscore.operators.joins import LookupTable
from sparkscore.runtime import (
    arrow_schema,
    to_arrow_table,
    create_local_dataframe,
    materialize_to_parquet,
    shuffle_partitions,
)
from sparkscore.sources import files

# Line-delimited files are split into blocks of this size, which tasks read independently.
BLOCK_BYTES = 8 << 20
# Size limit for whole-file reads, since the contents must fit in a single column value.
MAX_TEXT_BYTES = 1 << 30

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size bigint, modified timestamp, problem string"
)
_TEXT_SCHEMA = "path string, modified timestamp, text string, problem string"
_BLOCK_SCHEMA = (
    "path string, block_no bigint, n_lines bigint, text string, problem string"
)


class FolderReadResult(NamedTuple):
    """The rows read from a folder, plus the ``path`` and error (``problem``) of each unreadable entry."""

    rows: DataFrame
    unreadable: DataFrame


def read_texts(spark: SparkSession, folder: str) -> FolderReadResult:
    """Read each file into one row with its relative ``path``, ``modified`` time and full ``text``."""
    uri = files.to_absolute_uri(spark, folder)
    entries_df = _list_folder(spark, folder)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path, size, modified in _rows(batches):
            try:
                if size > MAX_TEXT_BYTES:
                    raise OSError(f"its {size} bytes are too many for one text")
                with fs.open_input_file(f"{root}/{path}") as file:
                    row = (path, modified, file.read().decode(), None)
            except (OSError, UnicodeError) as error:
                row = (path, modified, None, str(error))
            yield from to_arrow_table([row], schema).to_batches()

    schema = arrow_schema(_TEXT_SCHEMA)
    files_df = entries_df.filter("problem IS NULL").select("path", "size", "modified")
    texts_df = materialize_to_parquet(
        _repartition_work(files_df).mapInArrow(read_files, _TEXT_SCHEMA)
    )
    return FolderReadResult(
        texts_df.filter("problem IS NULL").drop("problem"),
        _aggregate_problems(entries_df, texts_df),
    )


def read_lines(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> FolderReadResult:
    """Read one row per line with its ``path``, ``line_no``, ``line_text`` and ``line_end`` (line feed or empty).

    An empty file yields one empty, unterminated line. A file with any unreadable block yields no lines.
    """
    uri = files.to_absolute_uri(spark, folder)
    entries_df = _list_folder(spark, folder)

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path, block_no in _rows(batches):
            try:
                with fs.open_input_file(f"{root}/{path}") as file:
                    start, end = (
                        _find_line_start(file, index * block_bytes)
                        for index in (block_no, block_no + 1)
                    )
                    text = file.read_at(end - start, start).decode()
                has_unterminated_line = (
                    not text.endswith("\n") if text else block_no == 0
                )
                row = (
                    path,
                    block_no,
                    text.count("\n") + has_unterminated_line,
                    text,
                    None,
                )
            except (OSError, UnicodeError) as error:
                row = (path, block_no, 0, None, str(error))
            yield from to_arrow_table([row], schema).to_batches()

    schema = arrow_schema(_BLOCK_SCHEMA)
    block_no_expr = (
        f"explode(sequence(0, greatest(size - 1, 0) div {block_bytes})) AS block_no"
    )
    input_splits_df = entries_df.filter("problem IS NULL").selectExpr(
        "path", block_no_expr
    )
    blocks_df = materialize_to_parquet(
        _repartition_work(input_splits_df).mapInArrow(read_blocks, _BLOCK_SCHEMA)
    )

    file_window = Window.partitionBy("path")
    line_offset = F.sum("n_lines").over(file_window.orderBy("block_no")) - col(
        "n_lines"
    )
    is_readable = count("problem").over(file_window) == 0
    offsets_df = blocks_df.select(
        "path", "block_no", when(is_readable, line_offset).alias("n_before")
    )
    readable_df = LookupTable(offsets_df.dropna(), ["path", "block_no"]).join_to(
        blocks_df, "inner", salt_by="block_no"
    )
    exploded = posexplode(F.slice(split("text", "\n"), lit(1), col("n_lines"))).alias(
        "position", "line_text"
    )
    lines_df = readable_df.withColumn("is_closed", col("text").endswith("\n")).select(
        "*", exploded
    )
    line_end = (
        when(expr("is_closed OR position + 1 < n_lines"), "\n")
        .otherwise("")
        .alias("line_end")
    )
    numbered_df = lines_df.select(
        "path", expr("n_before + position + 1 AS line_no"), "line_text", line_end
    )
    return FolderReadResult(numbered_df, _aggregate_problems(entries_df, blocks_df))


def dataset_from_path(path: Column) -> Column:
    """Extract the first whole-word ``train`` or ``test`` from the file's base name, or null if there is no match."""
    return regexp_substr(
        substring_index(path, "/", -1), lit(r"(?<!\p{L})(?:train|test)(?!\p{L})")
    )


def _list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files, plus any folders that could not be listed. Each level is listed in parallel."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    uri = files.to_absolute_uri(spark, folder)
    schema = arrow_schema(_ENTRY_SCHEMA)

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for (prefix,) in _rows(batches):
            try:
                entries = [
                    _to_entry_row(prefix, info)
                    for info in fs.get_file_info(FileSelector(f"{root}/{prefix}"))
                ]
            except (OSError, UnicodeError) as error:
                entries = [(prefix, False, None, None, str(error))]
            yield from to_arrow_table(entries, schema).to_batches()

    prefixes_df = create_local_dataframe(spark, [("",)], "prefix string")
    level_dfs = []
    while not prefixes_df.isEmpty():
        level_dfs.append(
            materialize_to_parquet(prefixes_df.mapInArrow(list_entries, _ENTRY_SCHEMA))
        )
        prefixes_df = _repartition_work(
            level_dfs[-1].filter("is_folder").selectExpr("path || '/' AS prefix")
        )
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder")


def _to_entry_row(prefix: str, info: FileInfo) -> tuple:
    is_folder = info.type == FileType.Directory
    error = None if info.is_file or is_folder else "it is neither a file nor a folder"
    return prefix + info.base_name, is_folder, info.size, info.mtime, error


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the byte offset of the first line starting at or after ``offset``, or the file size if there is none."""
    while 0 < offset <= file.size():
        chunk = file.read_at(1 << 16, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())


def _repartition_work(df: DataFrame) -> DataFrame:
    return df.repartition(shuffle_partitions(df.sparkSession), *df.columns)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _aggregate_problems(*dfs: DataFrame) -> DataFrame:
    errors_df = reduce(
        DataFrame.union,
        [df.filter("problem IS NOT NULL").select("path", "problem") for df in dfs],
    )
    return errors_df.groupBy("path").agg(F.min("problem").alias("problem"))
