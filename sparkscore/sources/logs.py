"""Append-only Parquet logs, deduplicated by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkscore.functions.times import utc_day
from sparkscore.runtime import collect_tuples, shuffle_partitions
from sparkscore.schema import FEATURES, double_columns_ddl, require_columns
from sparkscore.sources import files

_DECISION_SCHEMA = f"{double_columns_ddl(FEATURES)}, prob_default double, prediction int, threshold double, logged_at timestamp"


@dataclass(frozen=True)
class AppendLog:
    """A log partitioned by the UTC day of ``dated_by`` that deduplicates new rows against its existing entries.

    Duplicates of a key share the same timestamp, so even late arrivals are checked only against their own day's
    partition. An append never lists or reads other partitions. Appends are idempotent: an interrupted one leaves
    no partial files, and a retry adds only the missing entries. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    dated_by: str

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition days in ``df``, such as ``2024-10-31``."""
        return [
            day
            for (day,) in collect_tuples(
                df.select(utc_day(self.dated_by).cast("string")).distinct()
            )
        ]

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the whole log, or only the partitions for ``days``."""
        return self._entries(self._folders(days))

    def append(
        self,
        df: DataFrame,
        to_entries: Callable[[DataFrame], DataFrame] | None = None,
        days: Sequence[str] | None = None,
    ) -> Sequence[str]:
        """Append one entry per key in ``df`` that is not yet logged, and return the partition days of all input rows.

        ``to_entries`` adds the remaining log columns. It receives only new rows, so nothing is scored twice.
        Passing ``days`` avoids an extra scan.
        """
        days = self.days_of(df) if days is None else days
        if not days:
            return days
        new_df = df.dropDuplicates(list(self.keys))
        if existing_partitions := self._folders(days):
            new_df = new_df.join(
                self._entries(existing_partitions), list(self.keys), "left_anti"
            )
        # Range partitioning by time writes few files per day; the keys spread a skewed timestamp across tasks.
        new_df = new_df.repartitionByRange(
            shuffle_partitions(self.spark), self.dated_by, *self.keys
        )
        schema = StructType.fromDDL(self.schema)
        entries_df = require_columns(
            to_entries(new_df) if to_entries else new_df, schema.names, "a log entry"
        )
        typed_df = entries_df.selectExpr(
            *[
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in schema
            ]
        )
        output_df = typed_df.withColumn(
            "day", utc_day(self.dated_by)
        ).sortWithinPartitions("day", self.dated_by)
        output_df.write.mode("append").partitionBy("day").parquet(self.path)
        return days

    def _folders(self, days: Sequence[str] | None) -> list[str]:
        if not files.exists(self.spark, self.path):
            return []
        folders = (
            [self.path] if days is None else [f"{self.path}/day={day}" for day in days]
        )
        return [folder for folder in folders if files.exists(self.spark, folder)]

    def _entries(self, folders: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )


def request_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the scoring service's inference log, which stores each request's inputs, decision and threshold."""
    schema = (
        f"request_id bigint, batch_id bigint, {_DECISION_SCHEMA}, arrived_at timestamp"
    )
    return AppendLog(spark, path, schema, keys=["request_id"], dated_by="arrived_at")


def upload_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the file scoring inference log, which stores each uploaded record's inputs, decision and threshold."""
    schema = f"upload_id bigint, record_no bigint, {_DECISION_SCHEMA}"
    return AppendLog(
        spark, path, schema, keys=["upload_id", "record_no"], dated_by="logged_at"
    )
