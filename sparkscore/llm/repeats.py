"""Shared logic for the two substring deduplication operators: selecting candidates to shuffle, and removing spans.

A window's *minimizer* (the ``lead`` column) is its fixed-length substring with the smallest hash. Equal windows
have equal minimizers, so a window whose minimizer is unique in the corpus has no duplicate and is not shuffled.
Adjacent windows usually share a minimizer and are shuffled together as a *run*: ``n_windows`` windows from token
``start`` of a document, with the minimizer at offset ``lead_at`` in the run. Consecutive identical runs, as in
``aaaa...``, are run-length encoded as one row with a count of ``copies``.

Minimizers only determine which runs are compared. The operator confirms duplicates by comparing their tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from sparkscore.llm.batches import (
    RaggedArray,
    iter_chunks,
    run_start_mask,
    substrings,
    window_hashes,
)
from sparkscore.llm.corpus import materialize
from sparkscore.operators.joins import LookupTable

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Maximum number of distinct runs per minimizer, which bounds the data that one task has to compare.
MAX_VARIANTS = 256
BLOCK_WINDOWS = 1 << 16


@dataclass(frozen=True)
class TokenWindows:
    """Sliding windows of ``length`` tokens in a document; ``tokenize`` produces tokens of ``token_bytes`` bytes."""

    length: int
    tokenize: Callable[[pa.Array], RaggedArray]
    token_bytes: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window needs at least one token")

    @property
    def _run_width(self) -> int:
        return max(2 * self.length // 3, 1)

    @property
    def _scanner(self) -> _WindowScanner:
        return _WindowScanner(self.length, self._run_width, self.tokenize)

    def runs(self, texts: DataFrame) -> DataFrame:
        """Group the windows of every document into runs, without attaching their tokens."""
        schema = "doc_id bigint, start bigint, n_windows bigint, copies bigint, lead bigint, lead_at bigint"
        return materialize(texts.mapInArrow(self._scanner.list_runs, schema))

    def with_tokens(self, runs: DataFrame, texts: DataFrame) -> DataFrame:
        """Add the ``tokens`` that each run covers, and its minimizer length as ``lead_length``."""
        runs_by_doc = materialize(
            runs.groupBy("doc_id").agg(
                collect_list(struct(*runs.columns)).alias("runs")
            )
        )
        schema = f"{runs.schema.toDDL()}, tokens binary"
        runs_with_tokens = texts.join(runs_by_doc, "doc_id").mapInArrow(
            self._scanner.cut_runs, schema
        )
        return runs_with_tokens.withColumn(
            "lead_length", lit(self.length - self._run_width + 1)
        )

    def whole_spans(self, runs: DataFrame) -> DataFrame:
        """Return the ``start`` and ``end`` token offsets of each run."""
        return runs.selectExpr(
            "doc_id", "start", f"start + n_windows + {self.length - 1} AS end"
        )

    def echo_spans(self, runs: DataFrame) -> DataFrame:
        """Return the token spans covered by consecutive identical runs."""
        return self.whole_spans(
            runs.filter("copies > 1").withColumn(
                "n_windows", expr("copies * n_windows")
            )
        )

    def without_crowds(self, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return runs with at most ``MAX_VARIANTS`` variants per minimizer, and the spans of dropped duplicates.

        A common line in many different contexts becomes a hot key: the minimizer of arbitrarily many distinct runs.
        These runs are deduplicated and split into shorter runs, whose windows share more tokens and so have longer
        minimizers. If necessary, they are split down to single windows.
        """
        unskewed_dfs, all_duplicates = [], runs.limit(0)
        for width in (math.isqrt(self._run_width), 1):
            variant_counts = runs.groupBy("lead").agg(
                count_distinct(xxhash64("tokens")).alias("n")
            )
            hot_keys = LookupTable(
                variant_counts.filter(col("n") > MAX_VARIANTS).select("lead"), ["lead"]
            )
            if hot_keys.is_empty:
                break
            unskewed_dfs.append(hot_keys.join_to(runs, "left_anti", salt_by="doc_id"))
            distinct_runs, duplicate_runs = deduplicate_runs(
                hot_keys.join_to(runs, "left_semi", salt_by="doc_id")
            )
            runs = materialize(self._narrowed(distinct_runs, width))
            all_duplicates = all_duplicates.unionByName(duplicate_runs)
        return reduce(DataFrame.unionByName, unskewed_dfs, runs), self.whole_spans(
            all_duplicates
        )

    def _narrowed(self, runs: DataFrame, width: int) -> DataFrame:
        """Split runs every ``width`` tokens back from the minimizer, so that equal windows are split consistently."""
        parts = expr(
            f"sequence((lead_at - n_windows + 1) div {width}, lead_at div {width})"
        )
        minimizer_pos = col("lead_at") - width * col("part")
        minimizer_length = self.length - width + 1
        token_bytes = self.token_bytes
        part_start = greatest(minimizer_pos - width + 1, lit(0))
        n_windows = least(minimizer_pos + 1, "n_windows") - part_start
        updated_cols = {
            "start": col("start") + part_start,
            "n_windows": n_windows,
            "tokens": substring(
                "tokens",
                token_bytes * part_start + 1,
                token_bytes * (n_windows + self.length - 1),
            ),
            "lead": xxhash64(
                substring(
                    "tokens",
                    token_bytes * minimizer_pos + 1,
                    token_bytes * minimizer_length,
                )
            ),
            "lead_at": minimizer_pos - part_start,
            "lead_length": lit(minimizer_length),
        }
        return (
            runs.withColumn("part", explode(parts))
            .withColumns(updated_cols)
            .drop("part")
        )


@dataclass(frozen=True)
class _WindowScanner:
    """Executor-side logic for ``TokenWindows``."""

    length: int
    run_width: int
    tokenize: Callable[[pa.Array], RaggedArray]

    def list_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the runs of each document. Long texts are scanned in blocks."""
        for chunk in iter_chunks(batches):
            docs, doc_ids = self.tokenize(chunk["text"]), chunk["doc_id"].to_numpy()
            block_starts = range(0, len(docs.values) - self.length + 1, BLOCK_WINDOWS)
            if block_starts:
                yield pa.concat_batches(
                    [
                        self._runs_of_block(docs, doc_ids, block_start)
                        for block_start in block_starts
                    ]
                )

    def _runs_of_block(
        self, docs: RaggedArray, doc_ids: np.ndarray, block_start: int
    ) -> pa.RecordBatch:
        tokens = docs.values[
            block_start : block_start + BLOCK_WINDOWS + self.length - 1
        ]
        hashes = window_hashes(tokens, self.length - self.run_width + 1)
        window_minimizer_pos = _leftmost_minima(hashes, self.run_width)

        is_run_start = run_start_mask(window_minimizer_pos)
        doc_boundaries = (
            np.append(docs.bounds, docs.bounds - self.length + 1) - block_start
        )
        is_run_start[
            doc_boundaries[(doc_boundaries >= 0) & (doc_boundaries < len(is_run_start))]
        ] = True
        starts = np.flatnonzero(is_run_start)
        n_windows = np.diff(starts, append=len(is_run_start))
        doc_idx = docs.row_of(block_start + starts)
        in_one_document = block_start + starts + self.length <= docs.bounds[doc_idx + 1]
        starts = starts[in_one_document]
        n_windows = n_windows[in_one_document]
        doc_idx = doc_idx[in_one_document]
        minimizer_pos = window_minimizer_pos[starts]

        is_new = (
            run_start_mask(hashes[minimizer_pos])
            | run_start_mask(n_windows)
            | run_start_mask(doc_idx)
        )
        windows = substrings(tokens, self.length)
        pos = starts[~is_new]
        period = n_windows[~is_new]
        is_new[~is_new] = (windows[pos] != windows[pos - period]) | (
            windows[pos + period - 1] != windows[pos - 1]
        )
        new_idx = np.flatnonzero(is_new)
        return pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx[new_idx]],
                "start": block_start + starts[new_idx] - docs.bounds[doc_idx[new_idx]],
                "n_windows": n_windows[new_idx],
                "copies": np.diff(new_idx, append=len(is_new)),
                "lead": hashes[minimizer_pos[new_idx]].view(np.int64),
                "lead_at": minimizer_pos[new_idx] - starts[new_idx],
            }
        )

    def cut_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each document's ``runs`` and attach the tokens that each run covers."""
        for chunk in iter_chunks(batches):
            docs = self.tokenize(chunk["text"])
            runs = pa.RecordBatch.from_struct_array(chunk["runs"].flatten())
            starts = (
                np.repeat(docs.bounds[:-1], chunk["runs"].value_lengths())
                + runs["start"].to_numpy()
            )
            ends = starts + runs["n_windows"].to_numpy() + self.length - 1
            data, token_bytes = docs.values.tobytes(), docs.values.itemsize
            tokens = [
                data[a:b]
                for a, b in zip(
                    (token_bytes * starts).tolist(), (token_bytes * ends).tolist()
                )
            ]
            yield runs.append_column("tokens", pa.array(tokens, pa.binary()))


def deduplicate_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one run per distinct token sequence, and all runs that have a duplicate."""
    other_cols = [name for name in runs.columns if name != "tokens"]
    groups = materialize(
        runs.groupBy("tokens").agg(
            F.min(struct(*other_cols)).alias("first"), count("*").alias("n")
        )
    )
    duplicate_runs = LookupTable(
        groups.filter("n > 1").select("tokens"), ["tokens"]
    ).join_to(runs, "left_semi", salt_by="doc_id")
    return groups.select("first.*", "tokens"), duplicate_runs


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper 32 bits."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & 0xFFFFFFFF).view(np.int64)


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each document's sorted ``start`` and ``end`` pairs, which may overlap."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )


@dataclass(frozen=True)
class MergedSpans:
    """Spans from a ``with_spans`` chunk, with overlapping or adjacent spans merged; ``doc`` is the row index."""

    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, spans: pa.ListArray, token_bounds: np.ndarray) -> MergedSpans:
        """Merge each document's spans. ``token_bounds`` holds the documents' offsets in the flattened token array."""
        doc_idx = np.repeat(np.arange(len(spans)), spans.value_lengths())
        starts, ends = (
            field.to_numpy() + token_bounds[doc_idx]
            for field in spans.flatten().flatten()
        )
        is_group_start = run_start_mask(doc_idx)
        is_group_start[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
        group_starts = np.flatnonzero(is_group_start)
        doc_offsets = token_bounds[doc_idx[group_starts]]
        return cls(
            doc_idx[group_starts],
            starts[group_starts] - doc_offsets,
            np.maximum.reduceat(ends, group_starts) - doc_offsets,
        )

    def summary(self, n_docs: int) -> dict[str, pa.Array]:
        """Build the per-document ``n_removed`` and ``spans`` columns."""
        offsets = np.searchsorted(self.doc, np.arange(n_docs + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        n_removed = np.bincount(self.doc, self.ends - self.starts, n_docs).astype(
            np.int64
        )
        return {
            "n_removed": pa.array(n_removed),
            "spans": pa.ListArray.from_arrays(offsets, spans),
        }


def remove_byte_ranges(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with ranges of ``texts.values`` removed. Ranges must be sorted, disjoint and not cross texts."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = np.append(0, np.cumsum(ends - starts))[
        np.searchsorted(ends, texts.bounds, "right")
    ]
    return RaggedArray(
        texts.values[keep_mask], texts.bounds - removed_before
    ).to_binary()
