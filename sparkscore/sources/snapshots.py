"""Versioned Parquet tables that support merges and upserts.

Spark cannot overwrite a Parquet directory while reading it, and an interrupted overwrite would lose the table.
Each change is therefore written to a new directory and committed by updating the ``_current.json`` manifest.
Cleanup of old versions is left to the storage retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from sparkscore.operators.merging import last_per_key
from sparkscore.sources import files

# Compact a bucket of a keyed table once it has this many directories, to limit read amplification.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str

    def _current(self) -> dict:
        manifest_path = f"{self.path}/_current.json"
        return (
            files.read_json(self.spark, manifest_path)
            if files.exists(self.spark, manifest_path)
            else {"folders": []}
        )

    def _point_to(self, folders: list[str], **metadata: int) -> None:
        files.write_json(
            self.spark, f"{self.path}/_current.json", {"folders": folders, **metadata}
        )


@dataclass(frozen=True)
class SnapshotTable(_VersionedTable):
    """A table that is fully rewritten by each batch merge."""

    def current_path(self) -> str | None:
        """Return the current snapshot's Parquet directory, or ``None`` before the first commit."""
        return next(
            (f"{self.path}/{folder}" for folder in self._current()["folders"]), None
        )

    def read(self, initial: DataFrame) -> DataFrame:
        """Read the current snapshot with the schema of ``initial``, or return ``initial`` before the first commit."""
        path = self.current_path()
        return (
            initial
            if path is None
            else self.spark.read.schema(initial.schema).parquet(path)
        )

    def absorbed_until(self) -> int:
        """Return the high-water mark of merged part files, as a modification time in epoch microseconds."""
        return self._current().get("absorbed_until", 0)

    def replace(
        self, df: DataFrame, absorbed_until: int = 0, added_if: str | None = None
    ) -> DataFrame:
        """Commit ``df``, which may derive from ``read``, as the new snapshot and return it read back from storage.

        Rows matching ``added_if`` are also written to an ``added-*`` directory for streaming consumers.
        """
        folder = uuid.uuid4().hex
        previous_version = "".join(self._current()["folders"]) or "start"
        df.write.parquet(f"{self.path}/{folder}")
        snapshot_df = self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")
        if added_if:
            snapshot_df.filter(added_if).write.mode("overwrite").parquet(
                f"{self.path}/added-after-{previous_version}"
            )
        self._point_to([folder], absorbed_until=absorbed_until)
        return snapshot_df


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table for streaming upserts. Micro-batches write only changed rows; reads deduplicate by key.

    Rows are bucketed by an integer function of their key, and a micro-batch touches only the buckets it has
    rows for. The latest row per key is the one with the highest ``order`` values, by default the last one written.
    """

    schema: str
    keys: Sequence[str]
    bucket: Column = field(default_factory=lambda: lit(0))
    order: Sequence[str] = ("change_no",)

    def read(
        self,
        buckets: Sequence[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key, optionally pruned to ``buckets`` and filtered by ``key_filter``."""
        folders = [
            name
            for name in self._current()["folders"]
            if buckets is None or _parse_bucket_id(name) in buckets
        ]
        filtered_df = key_filter(self._stored(folders))
        needs_dedup = len(folders) > len(set(map(_parse_bucket_id, folders)))
        return (self._newest_per_key(filtered_df) if needs_dedup else filtered_df).drop(
            "change_no"
        )

    def upsert(self, changes_df: DataFrame, batch_no: int) -> None:
        """Upsert a micro-batch, which must have at most one row per key. Replaying the last batch is a no-op."""
        manifest = self._current()
        if manifest.get("batch_no") == batch_no:
            # A stateful query commits its state only if the micro-batch is consumed.
            changes_df.write.format("noop").mode("append").save()
            return
        change_no = manifest.get("change_no", 0) + 1
        folders = manifest["folders"] + self._write(
            changes_df.withColumn("change_no", lit(change_no).cast("bigint"))
        )
        folders_per_bucket = Counter(map(_parse_bucket_id, folders))
        if folders_to_compact := [
            name
            for name in folders
            if folders_per_bucket[_parse_bucket_id(name)] >= MAX_FOLDERS
        ]:
            compacted_folders = self._write(
                self._newest_per_key(self._stored(folders_to_compact))
            )
            folders = [
                name for name in folders if name not in folders_to_compact
            ] + compacted_folders
        self._point_to(folders, batch_no=batch_no, change_no=change_no)

    def _write(self, df: DataFrame) -> list[str]:
        folder = uuid.uuid4().hex
        bucketed_df = df.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [f"{folder}/{name}" for name in names if name.startswith("bucket=")]

    def _stored(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, change_no bigint").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, self.order).select(*df.columns)


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
