"""Helpers for reading documents and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, to_json

from sparkscore.llm.expressions import null_to_empty
from sparkscore.runtime import materialize_to_parquet
from sparkscore.sources.tables import repartition_for_parallelism, table_path

ARROW_BATCH_BYTES = 2 << 20

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    path = table_path(data_dir, "documents")
    return repartition_for_parallelism(spark.read.parquet(path), path, "doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the lexicographically greatest text.

    Checks for duplicate ids first to avoid shuffling the text when all ids are unique.
    """
    docs = docs.filter(isnotnull("doc_id"))
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    packed_df = docs.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return packed_df.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select a unique bigint ``doc_id`` and a non-null ``text`` for each document."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), null_to_empty("text").alias("text"))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and clean up the shuffle files that produced it.

    Later steps recover from the written table if an executor is lost, so an operator only needs enough local disk
    for its largest step rather than all steps combined. Text is sent to Python in small Arrow batches, because
    several copies of each batch are held off-heap, where they cannot spill to disk.
    """
    conf = df.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        conf.set(key, value)
    try:
        return materialize_to_parquet(df)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def materialize_with_total(df: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Call ``materialize`` and also return the sum of ``amount``, which is used to size the next step."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.sum(amount).alias("total")))
    return materialized_df, observation.get["total"] or 0
