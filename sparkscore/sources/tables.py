"""Read and write the tables in a data directory.

A table is the Parquet file or directory ``<name>.parquet``. If a merge job has written a snapshot ``<name>``
to the same directory, the table consists of that snapshot plus any files added to ``<name>.parquet`` since.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, get, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from sparkscore.functions.text import is_null_marker, parse_decimal, trim_line
from sparkscore.operators.ordering import GroupOrder
from sparkscore.runtime import arrow_schema, to_arrow_table, create_local_dataframe
from sparkscore.schema import (
    MEASURES,
    RAW_APPLICANT_SCHEMA,
    REGISTRY_KEYS,
    TABLE_SCHEMAS,
    require_columns,
)
from sparkscore.sources import files
from sparkscore.sources.snapshots import SnapshotTable

# Maps the headers of the public consumer-credit CSV export to internal column names.
EXPORT_HEADERS = {
    "Unnamed: 0": "row_id",
    "SeriousDlqin2yrs": "target",
    "RevolvingUtilizationOfUnsecuredLines": "util",
    "NumberOfTime30-59DaysPastDueNotWorse": "late_30_59",
    "DebtRatio": "debt_ratio",
    "MonthlyIncome": "income",
    "NumberOfOpenCreditLinesAndLoans": "open_lines",
    "NumberOfTimes90DaysLate": "late_90",
    "NumberRealEstateLoansOrLines": "real_estate",
    "NumberOfTime60-89DaysPastDueNotWorse": "late_60_89",
    "NumberOfDependents": "dependents",
    "Sex": "sex",
    "Sex_num": "sex_num",
}

# Typical size of a Parquet row group, the smallest split a scan can assign to a task.
ROW_GROUP_BYTES = 128 << 20
# Minimum on-disk size that justifies a separate task.
MIN_TASK_BYTES = 256 << 10

# Config key that caps the micro-batch size, so a backlog is processed in retryable increments.
FILES_PER_BATCH = "spark.sparkscore.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

_FILE_TIME = "_metadata.file_modification_time"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _current_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return SnapshotTable(spark, f"{data_dir}/{name}").current_path() or table_path(
        data_dir, name
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema, applying ``repartition_for_parallelism`` if ``spread`` is set."""
    path = _current_path(spark, data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if path != table_path(data_dir, name):
        df, _ = _upsert_new_parts(df, data_dir, name)
    return repartition_for_parallelism(df, path) if spread else df


def merge_into(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    name: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    added_if: str | None = None,
) -> DataFrame:
    """Apply ``merge_fn`` to a registry table, commit the result to ``out_dir`` and return the new snapshot.

    The first snapshot is seeded from ``data_dir``. Rows matching ``added_if`` are published to streaming consumers.
    """
    table = SnapshotTable(spark, f"{out_dir}/{name}")
    current_df, high_water_mark = _upsert_new_parts(
        table.read(read_table_or_empty(spark, data_dir, name)), out_dir, name
    )
    return table.replace(merge_fn(current_df), high_water_mark, added_if)


def _upsert_new_parts(
    snapshot_df: DataFrame, data_dir: str, name: str
) -> tuple[DataFrame, int]:
    """Upsert unmerged part files into ``snapshot_df`` and return the result with the new high-water mark."""
    spark = snapshot_df.sparkSession
    path = table_path(data_dir, name)
    high_water_mark = SnapshotTable(spark, f"{data_dir}/{name}").absorbed_until()
    if not files.exists(spark, path):
        return snapshot_df, high_water_mark
    updates_df = (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(path)
        .filter(f"{_FILE_TIME} > timestamp_micros({high_water_mark})")
    )
    (latest_mtime,) = updates_df.selectExpr(f"unix_micros(max({_FILE_TIME}))").first()
    if latest_mtime is None:
        return snapshot_df, high_water_mark
    return (
        updates_df.unionByName(
            snapshot_df.join(updates_df, REGISTRY_KEYS[name], "left_anti")
        ),
        latest_mtime,
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with ``read_table``, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, _current_path(spark, data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_local_dataframe(spark, [], TABLE_SCHEMAS[name])


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table, inferring the schema from its files. Registry tables use their declared schema."""
    if name in REGISTRY_KEYS:
        return read_table(spark, data_dir, name)
    return spark.read.parquet(_current_path(spark, data_dir, name))


def repartition_for_parallelism(
    df: DataFrame, path: str, *unique_key: str
) -> DataFrame:
    """Repartition a table that has too few input splits to use the available cores.

    Useful before expensive per-row work on a small table. Large tables are never shuffled.
    Hash partitioning on a unique key, if given, avoids the sort that round-robin partitioning requires.
    """
    n_files, n_bytes = files.count_files_and_bytes(df.sparkSession, path)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES
    )
    n_splits = max(n_files, n_bytes // ROW_GROUP_BYTES, 1)
    return df.repartition(n_tasks, *unique_key) if n_tasks >= 2 * n_splits else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream a table's incoming files and the rows added by merges, using the declared schema."""
    if not files.exists(spark, _current_path(spark, data_dir, name)):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    schema = (
        RAW_APPLICANT_SCHEMA if name.startswith("applicants_") else TABLE_SCHEMAS[name]
    )
    files_per_batch = spark.conf.get(FILES_PER_BATCH, str(DEFAULT_FILES_PER_BATCH))
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default the file source skips files a week older than the newest one, but late data must be processed.
    reader = reader.option("maxFileAge", "36500d")
    stream_df = reader.parquet(f"{data_dir}/{{{name}.parquet,{name}/added-*}}")
    return (
        repartition_for_parallelism(stream_df, table_path(data_dir, name))
        if spread
        else stream_df
    )


def part_path(data_dir: str, name: str, part_name: str) -> str:
    """Return the path of a table's named part file."""
    return f"{table_path(data_dir, name)}/part-{quote(part_name, safe='')}.parquet"


def write_part(
    spark: SparkSession,
    data_dir: str,
    name: str,
    part_name: str,
    rows: Iterable[Sequence],
) -> None:
    """Write a few rows to a named part file without running a Spark job, overwriting the file if it exists."""
    buffer = pa.BufferOutputStream()
    pq.write_table(to_arrow_table(rows, arrow_schema(TABLE_SCHEMAS[name])), buffer)
    files.write_bytes(
        spark, part_path(data_dir, name, part_name), buffer.getvalue().to_pybytes()
    )


def read_part(
    spark: SparkSession, data_dir: str, name: str, part_name: str
) -> list[dict]:
    """Read the rows of a part file written by ``write_part``."""
    return (
        pq.ParquetFile(
            pa.BufferReader(
                files.read_bytes(spark, part_path(data_dir, name, part_name))
            )
        )
        .read()
        .to_pylist()
    )


def find_applicants(spark: SparkSession, data_dir: str, dataset: str) -> str | None:
    """Return the path of the ``train`` or ``test`` applicants (snapshot, Parquet or CSV with a header), if any."""
    name = f"applicants_{dataset}"
    candidate_paths = (_current_path(spark, data_dir, name), f"{data_dir}/{name}.csv")
    return next((path for path in candidate_paths if files.exists(spark, path)), None)


def read_applicants(
    spark: SparkSession, data_dir: str, dataset: str, spread: bool = False
) -> DataFrame:
    """Read applicants with the source schema, so that missing columns are detected rather than read as null."""
    path = find_applicants(spark, data_dir, dataset)
    if path is None:
        raise FileNotFoundError(f"{data_dir} has no table applicants_{dataset}")
    df = (
        read_applicant_csv(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    require_columns(df, ["row_id"], path)
    return repartition_for_parallelism(df, path, "row_id") if spread else df


def read_applicant_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files that share a header of internal or ``EXPORT_HEADERS`` column names.

    The unnamed index column becomes ``row_id``. Without one, ``row_id`` is the 1-based row number across all files
    in file name order. Unknown columns remain strings. A value that is neither a number nor a null marker
    fails the job, as does a label other than 0 or 1. For extracts that may contain such values, use
    ``sparkscore.sources.extracts``, which quarantines them.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", escape='"'
    )
    # Undo Spark's generated names for unnamed columns, since each file's header is validated against the schema.
    headers = [
        "" if header == f"_c{position}" else header
        for position, header in enumerate(reader.csv(path).columns)
    ]
    raw_df = reader.schema(
        StructType([StructField(header, StringType()) for header in headers])
    ).csv(path)
    column_names = [
        EXPORT_HEADERS.get(header, header or "row_id") for header in headers
    ]
    renamed_df = (
        raw_df.toDF(*column_names)
        if "row_id" in column_names
        else _add_record_index(raw_df).toDF("row_id", *column_names)
    )
    return renamed_df.withColumns(
        {
            name: _cast_field(name)
            for name in ("row_id", "target", *MEASURES)
            if name in column_names
        }
    )


def _add_record_index(df: DataFrame) -> DataFrame:
    """Prepend a row number, in file order, to the columns of a file scan."""
    # The file path is a URI, so escape plus signs to keep url_decode from turning them into spaces.
    with_offsets_df = df.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS in_block",
        "array(*) AS fields",
    )
    indexed_df = GroupOrder([], ["file", "block", "in_block"]).numbered(
        with_offsets_df, "position"
    )
    return indexed_df.select(
        "position", *[get("fields", i) for i in range(len(df.columns))]
    )


def _cast_field(name: str) -> Column:
    field = trim_line(name)
    if name == "row_id":
        return field.cast("bigint")
    number = parse_decimal(field)
    expected = "a number"
    if name == "target":
        number = when(number.isin(0, 1), number.cast("int"))
        expected = "0 or 1"
    parse_error = raise_error(concat(lit(f"{name} is not {expected}: "), field))
    return when(~is_null_marker(field), coalesce(number, parse_error))
