"""Cache expensive per-word computations within a task so repeated words are not recomputed."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from sparkscore.llm.batches import RaggedArray, Words, concat_ranges, run_start_mask

SLOT_BITS = 21
MAX_ROW_BYTES = 16 << 20

_EMPTY_SLOT = -1


def cache_per_worker(
    spark: SparkSession, source: Any, factory: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast plain data and return a getter that lazily builds and caches ``factory(source)`` on each worker.

    A Python worker retains a broadcast across the tasks of a job, so the cached object is reused too.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Any:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(broadcast_state.value["source"])
        return broadcast_state.value["built"]

    return get_or_create


class WordCache:
    """Caches the row of integers that ``compute`` returns for each word, keyed by a 64-bit hash.

    The hash table has a fixed number of slots and is updated in place. On a slot collision, the new word evicts the
    cached word unless both appear in the current batch. The cache is cleared once its rows exceed ``max_bytes``.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], RaggedArray],
        slot_bits: int = SLOT_BITS,
        max_bytes: int = MAX_ROW_BYTES,
    ):
        self._compute = compute
        self._slot_bits = slot_bits
        self._max_bytes = max_bytes
        self._hashes = np.zeros(1 << slot_bits, np.uint64)
        self._rows = bytearray()
        # Each slot packs its row's offset into the upper 32 bits and the row's length into the lower 32 bits.
        self._places = np.full(1 << slot_bits, _EMPTY_SLOT)

    def by_text(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated per-word results for each text. Words are split on ASCII whitespace."""
        if len(self._rows) > self._max_bytes:
            self._rows.clear()
            self._places.fill(_EMPTY_SLOT)
        words = Words.of(texts)
        hashes, inverse_idx = np.unique(words.hashes().values, return_inverse=True)
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        entries = self._places[slots]
        is_miss = (entries == _EMPTY_SLOT) | (self._hashes[slots] != hashes)

        word_idx = np.empty(len(hashes), np.int64)
        word_idx[inverse_idx] = np.arange(len(inverse_idx))
        entries[is_miss] = self._append(
            self._compute(words.stretches(word_idx[is_miss], word_idx[is_miss] + 1))
        )
        for mask in (is_miss & run_start_mask(slots), ~is_miss):
            self._hashes[slots[mask]], self._places[slots[mask]] = (
                hashes[mask],
                entries[mask],
            )

        starts = (entries >> 32)[inverse_idx]
        lengths = (entries & 0xFFFFFFFF)[inverse_idx]
        word_results = RaggedArray.with_lengths(
            np.frombuffer(self._rows, np.uint32)[concat_ranges(starts, lengths)],
            lengths,
        )
        return RaggedArray(word_results.values, word_results.bounds[words.bounds])

    def _append(self, rows: RaggedArray) -> np.ndarray:
        base_offset = len(self._rows) // np.dtype(np.uint32).itemsize
        self._rows += rows.values.astype(np.uint32).tobytes()
        return (base_offset + rows.bounds[:-1]) << 32 | rows.lengths
