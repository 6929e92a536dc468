"""Convert documents to sets of word shingles, sorted in a global order that puts rare shingles first.

Each shingle is encoded as a 63-bit token: a frequency bucket, then its inverted length, then a 53-bit hash. Sorting
tokens therefore puts known frequent shingles last and orders the rest longest first, since long words are rare.
The order only makes prefix filtering more selective; any order gives the same similarities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparkscore.llm.batches import (
    RaggedArray,
    Words,
    iter_chunks,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from sparkscore.llm.corpus import materialize_with_total

FREQUENCY_TABLE_SLOTS = 1 << 23
MAX_FREQUENT_SHINGLES = 1 << 20
SHINGLES_PER_COUNT_BLOCK = 1 << 22
MIN_BLOCK_FREQUENCY = 3

_HASH_BITS = 53
_SHORTNESS_BITS = 6
_TOP_CLASS = 15


def _extract_shingles(texts: pa.Array, n_words: int) -> RaggedArray:
    """Extract shingles without their frequency buckets. A non-empty text under ``n_words`` words yields one shingle."""
    words = Words.of(texts, lower=True)
    word_counts = np.diff(words.bounds)
    doc_starts = words.bounds[:-1] + (n_words - 1) * np.arange(len(word_counts))
    hashes, word_lengths = np.zeros(
        (2, len(words.starts) + (n_words - 1) * len(word_counts) + 1), np.uint64
    )
    positions = concat_ranges(doc_starts, word_counts)
    hashes[positions], word_lengths[positions + 1] = (
        words.hashes().values,
        words.ends - words.starts,
    )

    byte_offsets = np.cumsum(word_lengths)
    max_length = (1 << _SHORTNESS_BITS) - 1
    inverted_lengths = max_length - np.minimum(
        byte_offsets[n_words:] - byte_offsets[:-n_words], max_length
    )
    tokens = inverted_lengths << _HASH_BITS | window_hashes(hashes[:-1], n_words) >> (
        64 - _HASH_BITS
    )
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    return RaggedArray.with_lengths(
        tokens[concat_ranges(doc_starts, n_shingles)].view(np.int64), n_shingles
    )


def build_frequency_table(texts: DataFrame, n_words: int) -> np.ndarray:
    """Build a fixed-size lookup table of log2 counts for frequent shingles, indexed by hash.

    All documents are counted in blocks. Each block emits only shingles seen at least ``MIN_BLOCK_FREQUENCY`` times.
    """
    partial_counts = texts.mapInArrow(
        partial(_count_frequent_shingles, n_words=n_words), "token bigint, n bigint"
    )
    counts, total_count = materialize_with_total(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), col("n")
    )
    frequent = counts.filter(col("n") > total_count // MAX_FREQUENT_SHINGLES).toArrow()
    frequency_table = np.zeros(FREQUENCY_TABLE_SLOTS, np.uint8)
    buckets = np.minimum(np.log2(frequent["n"].to_numpy()), _TOP_CLASS).astype(np.uint8)
    np.maximum.at(
        frequency_table,
        frequent["token"].to_numpy() & (FREQUENCY_TABLE_SLOTS - 1),
        buckets,
    )
    return frequency_table


def _count_frequent_shingles(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    def count_block(block: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(block)
        tokens.sort()
        shifted = tokens[MIN_BLOCK_FREQUENCY - 1 :]
        frequent_tokens, n_matches = np.unique(
            shifted[shifted == tokens[: len(shifted)]], return_counts=True
        )
        return pa.record_batch(
            {"token": frequent_tokens, "n": n_matches + MIN_BLOCK_FREQUENCY - 1}
        )

    block = []
    for chunk in iter_chunks(batches):
        block.append(_extract_shingles(chunk["text"], n_words).values)
        if sum(map(len, block)) >= SHINGLES_PER_COUNT_BLOCK:
            yield count_block(block)
            block = []
    if block:
        yield count_block(block)


@dataclass(frozen=True)
class ShingleSetBuilder:
    """Converts texts to sorted shingle sets on executors, using the broadcast result of ``build_frequency_table``."""

    n_words: int
    classes: Broadcast

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct tokens of each text, in ascending order."""
        shingles = _extract_shingles(texts, self.n_words)
        buckets = self.classes.value[
            shingles.values & (FREQUENCY_TABLE_SLOTS - 1)
        ].astype(np.int64)
        encoded = RaggedArray(
            buckets << (_HASH_BITS + _SHORTNESS_BITS) | shingles.values, shingles.bounds
        )
        return [
            tokens[run_start_mask(tokens)] for tokens in map(np.sort, encoded.rows())
        ]
