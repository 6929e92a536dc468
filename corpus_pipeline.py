"""Pipeline that turns raw documents into a sequence packing plan for training.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage; all but the last
preserve the input columns. Null text is treated as empty, so the first stage filters it out. From the second stage on,
rows with a null ``doc_id`` are dropped and documents are deduplicated by id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct

from sparkscore.llm.corpus import (
    deduplicate_by_id,
    read_corpus_table,
    read_documents,
    materialize,
)
from sparkscore.llm.decontamination import find_contamination
from sparkscore.llm.jaccard_join import cluster_near_duplicates
from sparkscore.llm.quality import assess_quality
from sparkscore.llm.queries import build_packing_plan
from sparkscore.llm.secret_samples import build_labelled_samples
from sparkscore.llm.secret_scan import RandomnessModel, find_secrets
from sparkscore.operators.joins import LookupTable


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    return _unpack_with_text(
        assess_quality(_pack_rows(docs)).filter("kept"), col("clean_text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    clusters = cluster_near_duplicates(
        docs, shingle_words=5, similarity=0.8, count_links=False
    )
    return _exclude_documents(docs, clusters.filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, contamination.filter(size("spans") > 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every detected secret without dropping any documents."""
    model = RandomnessModel.fit(build_labelled_samples(docs))
    return _unpack_with_text(find_secrets(_pack_rows(docs), model), col("masked_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack the full row into a struct to avoid name collisions with result columns."""
    return docs.select("text", struct("*").alias("row"))


def _unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack rows from ``_pack_rows``, replacing ``text`` and recomputing ``n_chars`` if that column exists."""
    docs = packed_df.select(inline(array(col("row").withField("text", text))))
    dtypes = dict(docs.dtypes)
    return (
        docs.withColumn("n_chars", length("text").cast(dtypes["n_chars"]))
        if "n_chars" in dtypes
        else docs
    )


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    remaining_df = LookupTable(excluded_df.select("doc_id"), ["doc_id"]).join_to(
        deduplicate_by_id(docs).select("doc_id", struct("*").alias("row")),
        "left_anti",
        salt_by="doc_id",
    )
    return remaining_df.select("row.*")
