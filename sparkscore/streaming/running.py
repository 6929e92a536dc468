"""Helpers for running streaming queries and pinning their model across restarts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparkscore.model.scorer import Scorer
from sparkscore.runtime import scratch_scope
from sparkscore.sources import files
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.snapshots import KeyedTable

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State partitions for low-cardinality aggregates. Extra partitions would be empty but still commit every micro-batch.
SMALL_STATE_PARTITIONS = 2

_query_start_lock = threading.Lock()


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its ID, then cleans up scratch data."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup)


def start(
    writer: DataStreamWriter,
    out: Outputs,
    every: str | None,
    n_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the job's checkpoint in ``out`` if there is one.

    A new query's state partition count is fixed by the shuffle partition setting at startup. This uses
    ``n_partitions``, falling back to the session's setting and then to the default parallelism.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = out.spark.conf
    with _query_start_lock:
        session_partitions = conf.get(SHUFFLE_PARTITIONS, None)
        conf.set(
            SHUFFLE_PARTITIONS,
            n_partitions
            or session_partitions
            or out.spark.sparkContext.defaultParallelism,
        )
        try:
            return triggered_writer.option(
                "checkpointLocation", out.path(f"streams/{out.job}/progress")
            ).start()
        finally:
            if session_partitions is None:
                conf.unset(SHUFFLE_PARTITIONS)
            else:
                conf.set(SHUFFLE_PARTITIONS, session_partitions)


def run(
    writer: DataStreamWriter,
    out: Outputs,
    every: str | None,
    n_partitions: int | None = None,
) -> None:
    """Start a streaming query and block until it terminates."""
    query = start(writer, out, every, n_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    out: Outputs,
    table_name: str,
    every: str | None,
    n_partitions: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Run a streaming aggregation, upsert its updated rows into ``table_name``, and return that table."""
    bucket = lit(0) if bucket is None else bucket
    table = KeyedTable(
        out.spark, out.path(table_name), aggregate_df.schema.toDDL(), keys, bucket
    )
    run(
        aggregate_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        out,
        every,
        n_partitions,
    )
    return table.read()


def load_or_fit_scorer(out: Outputs, fit: Callable[[], Scorer]) -> Scorer:
    """Load the job's scorer, fitting and saving it on the first run so that scoring is consistent across restarts."""
    path = out.path(f"streams/{out.job}/scorer.npz")
    if not files.exists(out.spark, path):
        fit().save(out.spark, path)
    return Scorer.load(out.spark, path)
