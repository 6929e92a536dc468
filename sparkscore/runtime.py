"""Spark session setup, shared scratch storage, and helpers for jobs that run multiple actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkscore.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column costs more than planning the wide feature expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse the same expressions across many scans, and the default codegen cache is too small to hold them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of runs, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_ACTIONS = 8

CACHE_BATCH_ROWS = "spark.sql.inMemoryColumnarStorage.batchSize"
MAX_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_settings_lock = threading.RLock()
# Maps (session, config key) to the original value, followed by the values of active ``session_setting`` overrides.
_setting_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. All jobs also run on externally created sessions."""
    builder = SparkSession.builder.appName("sparkscore").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlsplit(configured_dir).path.rstrip("/") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkscore-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    if _scoped_folders.get() is not None:
        return materialize_to_parquet(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet so readers benefit from predicate pushdown and column pruning.

    Writes to a new folder that is deleted when the application or the enclosing ``scratch_scope`` exits.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    if (scratch_folders := _scoped_folders.get()) is None:
        files.remove_at_exit(rows.sparkSession, path)
    else:
        scratch_folders.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and scratch tables created in the block. Required for long-running streams."""
    scratch_folders: list[str] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            files.remove_scratch_folder(spark, folder)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Overrides may overlap across threads; the last to exit restores the original."""
    with _settings_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        value_stack = _setting_overrides.setdefault((spark, name), [previous_value])
        value_stack.append(value)
    try:
        yield
    finally:
        with _settings_lock:
            del value_stack[value_stack.index(value, 1)]
            if len(value_stack) == 1:
                del _setting_overrides[spark, name]
            if value_stack[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_stack[-1])


@contextmanager
def cached(rows: DataFrame, batch_rows: int | None = None) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage.

    Spark buffers thousands of rows per batch regardless of row size, so set ``batch_rows`` for very large rows.
    """
    batching = (
        session_setting(rows.sparkSession, CACHE_BATCH_ROWS, str(batch_rows))
        if batch_rows
        else nullcontext()
    )
    with _settings_lock, batching:
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def broadcast(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast plain data of a fixed or validated size, such as weights, and destroy the variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@cache
def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(rows: Iterable[Sequence], schema: str | pa.Schema) -> pa.Table:
    """Convert a few Python rows to an Arrow table. Tasks cannot parse DDL and must pass an ``arrow_schema`` result."""
    pa_schema = (
        schema
        if isinstance(schema, pa.Schema)
        else to_arrow_schema(StructType.fromDDL(schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row, strict=True)) for row in rows], pa_schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small, fixed number of local rows, such as fitted parameters."""
    return spark.createDataFrame(to_arrow_table(rows, arrow_schema(schema)))


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame of bounded size as plain tuples. Much faster than ``collect`` for thousands of rows."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
