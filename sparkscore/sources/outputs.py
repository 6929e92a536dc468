"""Write a job's results to its output folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparkscore.runtime import new_scratch_path, create_local_dataframe
from sparkscore.sources import files
from sparkscore.sources.tables import table_path

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Outputs:
    """Writer for named outputs in one folder. Reusing a name overwrites only that output."""

    spark: SparkSession
    folder: str
    job: str

    @classmethod
    def of(cls, spark: SparkSession, out_dir: str | None, job: str) -> Outputs:
        """The caller's folder or, without one, a new folder under ``spark.checkpoint.dir``."""
        folder = str(out_dir) if out_dir else new_scratch_path(spark, job)
        log.info("%s writes to %s", job, folder)
        return cls(spark, folder, job)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back so downstream steps do not recompute it."""
        path = table_path(self.folder, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame of any size as CSV files with a header and read it back."""
        path = self.path(f"{name}.csv")
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
        return self.spark.read.schema(df.schema).options(**_CSV_OPTIONS).csv(path)

    def report(self, name: str, df: DataFrame, order_by: list) -> None:
        """Write a small, fixed-size summary as a single sorted CSV file."""
        self.csv(name, df.repartition(1).sortWithinPartitions(*order_by))

    def json(self, name: str, document: Any) -> None:
        """Write a JSON document."""
        files.write_json(self.spark, self.path(f"{name}.json"), document)

    def retire_table(
        self, name: str, schema: str, suffixes: Sequence[str] = ("parquet", "csv")
    ) -> None:
        """Truncate a stale table left by a previous run so it is not mistaken for this run's output."""
        for suffix in suffixes:
            if files.exists(self.spark, self.path(f"{name}.{suffix}")):
                write = self.csv if suffix == "csv" else self.table
                write(name, create_local_dataframe(self.spark, [], schema))

    def retire_json(self, name: str) -> None:
        """Overwrite a stale JSON document left by a previous run with an empty object."""
        if files.exists(self.spark, self.path(f"{name}.json")):
            self.json(name, {})
