"""Queries that run each operator on a full table in a data directory, returning digests instead of output text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from sparkscore.llm.corpus import read_corpus_table, read_documents
from sparkscore.llm.decontamination import find_contamination
from sparkscore.llm.jaccard_join import cluster_near_duplicates
from sparkscore.llm.packing import pack_pieces
from sparkscore.llm.personal_data import find_personal_data
from sparkscore.llm.quality import assess_quality
from sparkscore.llm.secret_samples import build_labelled_samples
from sparkscore.llm.secret_scan import RandomnessModel, find_secrets
from sparkscore.llm.spans import listed
from sparkscore.llm.substring import remove_repeated_words
from sparkscore.llm.suffix_array import remove_repeated_bytes
from sparkscore.llm.token_counts import count_tokens, read_pieces
from sparkscore.llm.tokenizing import tokenize_documents, resolve_tokenizer_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and summarize the result per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document, using fixed patterns and models trained with words from the corpus."""
    docs = read_documents(spark, data_dir)
    model = RandomnessModel.fit(build_labelled_samples(docs))
    return _build_span_report(find_secrets(docs, model), ["assign", "access", "hex"])


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word sequences that occur more than once, and summarize the result per document."""
    normalized_text = trim(
        regexp_replace("kept", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(read_documents(spark, data_dir), min_words=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that share a word 10-gram with each document."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute ``best_fit_packing`` for any documents. Token ids are replaced by a checksum to avoid storing them."""
    chunks = tokenize_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir),
        shingle_words=3,
        similarity=0.9,
        count_links=False,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, how much the line rules remove, and whether it is kept."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        _array_size("line_faults").alias("n_removed_lines"),
        "n_lost_chars",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: email and IP addresses, and card, phone and account numbers."""
    return _build_span_report(
        find_personal_data(read_documents(spark, data_dir)),
        ["email", "ip", "card", "phone"],
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens by greedy subword matching against a byte-level vocabulary."""
    vocabulary = read_pieces(
        spark, resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("bigint")


def _build_span_report(scanned_docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    return scanned_docs.select(
        "doc_id",
        *[_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds],
        sha2(listed(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        listed(col("spans")).alias("spans"),
    )
