"""Remove repeated byte strings by sorting suffixes.

Only the first ``min_bytes`` bytes of a suffix are compared, and only suffixes with a shared lead are sorted
(see ``repeats``). Range partitioning on sampled leading bytes gives buckets of similar size, with very frequent
strings spread over many buckets. Each bucket sorts its suffixes with multikey quicksort to find duplicates.
Suffixes at either end of a bucket are then compared across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, length

from sparkscore.llm.batches import (
    RaggedArray,
    iter_chunks,
    concat_ranges,
    run_start_mask,
    substrings,
)
from sparkscore.llm.corpus import (
    materialize,
    materialize_with_total,
    select_document_texts,
)
from sparkscore.llm.repeats import (
    SPANS_TYPE,
    MergedSpans,
    TokenWindows,
    deduplicate_runs,
    with_spans,
    remove_byte_ranges,
)
from sparkscore.runtime import shuffle_partitions

BUCKET_BYTES = 16 << 20
SUFFIXES_PER_SORT = 1 << 16
# A lead with more distinct runs than this in one bucket is too large for one sort and is deferred to the second pass.
MAX_RUNS_PER_SORT = 2048
SYMBOL_BYTES = 40


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones in the same document; substrings never cross documents.
    The result has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes, which
    are binary because a span boundary may split a character. Nothing is removed from null, empty or short texts.
    Rows without an id are dropped, and duplicate rows count as a single document.
    """
    texts = select_document_texts(docs)
    windows = TokenWindows(min_bytes, RaggedArray.of, 1)
    all_runs = windows.runs(texts)
    shared_leads = (
        all_runs.groupBy("lead").agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    runs = windows.with_tokens(all_runs.join(shared_leads, "lead", "left_semi"), texts)
    runs, n_bytes = materialize_with_total(runs, length("tokens"))
    n_buckets = max(shuffle_partitions(docs.sparkSession), n_bytes // BUCKET_BYTES)
    spans = _find_repeated_spans(runs.drop("copies"), windows, n_buckets).union(
        windows.echo_spans(runs)
    )
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    return with_spans(texts, spans).mapInArrow(_remove_spans, schema)


def _find_repeated_spans(
    runs: DataFrame, windows: TokenWindows, n_buckets: int
) -> DataFrame:
    def sort_buckets(buckets: DataFrame, has_neighbours: bool) -> DataFrame:
        sort_fn = partial(
            _sort_bucket, min_bytes=windows.length, has_neighbours=has_neighbours
        )
        return buckets.mapInArrow(
            sort_fn, f"{buckets.schema.toNullable().toDDL()}, first bigint, last bigint"
        )

    leading_bytes = expr("substring(tokens, lead_at + 1, lead_length)")
    first_pass = materialize(
        sort_buckets(
            runs.repartitionByRange(n_buckets, leading_bytes, "doc_id", "start"),
            has_neighbours=True,
        )
    )
    deferred_runs, hot_lead_spans = windows.without_crowds(
        first_pass.filter(isnotnull("tokens")).drop("first", "last")
    )
    distinct_runs, duplicate_runs = deduplicate_runs(materialize(deferred_runs))
    second_pass = sort_buckets(
        distinct_runs.repartition(n_buckets, "lead"), has_neighbours=False
    )
    matched_runs = first_pass.unionByName(second_pass).filter("first <= last")
    spans = matched_runs.selectExpr(
        "doc_id", "start + first AS start", f"start + last + {windows.length} AS end"
    )
    return spans.union(windows.whole_spans(duplicate_runs)).union(hot_lead_spans)


def _sort_bucket(
    batches: Iterable[pa.RecordBatch], min_bytes: int, has_neighbours: bool
) -> Iterator[pa.RecordBatch]:
    """Annotate runs with the offsets of their ``first`` and ``last`` repeated suffixes.

    The leads at either end of a bucket may continue in adjacent buckets. Their distinct runs keep their tokens
    so they can be compared across the boundary.
    """
    batches = list(batches)
    if not batches:
        return
    runs = pa.concat_batches(batches)
    text = RaggedArray.of(runs["tokens"])
    lead_at = runs["lead_at"].to_numpy()
    lead_length = runs["lead_length"].to_numpy()
    starts = text.bounds[:-1]
    n_suffixes = text.lengths - min_bytes + 1

    lead_rank = multikey_quicksort(
        text.values, starts + lead_at, lead_length, lead_length
    )
    group_key = (lead_rank * min_bytes + lead_at) * min_bytes + n_suffixes
    run_rank = multikey_quicksort(text.values, starts, text.lengths, group_key)
    is_duplicate = np.bincount(run_rank)[run_rank] > 1
    first = np.where(is_duplicate, 0, n_suffixes)
    last = np.where(is_duplicate, n_suffixes - 1, -1)

    distinct_idx = np.unique(run_rank, return_index=True)[1]
    n_distinct = np.bincount(lead_rank[distinct_idx])[lead_rank[distinct_idx]]
    is_deferred = np.zeros(len(runs), bool)
    if has_neighbours:
        is_boundary = np.isin(lead_rank[distinct_idx], [0, lead_rank.max()])
        is_deferred[distinct_idx] = is_boundary | (n_distinct > MAX_RUNS_PER_SORT)
    candidates = distinct_idx[(n_distinct > 1) & ~is_deferred[distinct_idx]]
    for chunk in _split_at_lead_boundaries(
        candidates, lead_rank[candidates], n_suffixes[candidates]
    ):
        run_idx = np.repeat(chunk, n_suffixes[chunk])
        offset = concat_ranges(np.zeros_like(chunk), n_suffixes[chunk])
        alignment = lead_rank[run_idx] * min_bytes + lead_at[run_idx] - offset
        rank = multikey_quicksort(
            text.values,
            starts[run_idx] + offset,
            np.full(len(run_idx), min_bytes),
            alignment,
        )
        is_repeated = np.bincount(rank)[rank] > 1
        np.minimum.at(first, run_idx[is_repeated], offset[is_repeated])
        np.maximum.at(last, run_idx[is_repeated], offset[is_repeated])

    tokens = runs["tokens"].take(pa.array(np.arange(len(runs)), mask=~is_deferred))
    columns = dict(zip(runs.column_names, runs.columns)) | {
        "tokens": tokens,
        "first": first,
        "last": last,
    }
    yield pa.record_batch(columns).filter(is_deferred | (first <= last))


def _split_at_lead_boundaries(
    runs: np.ndarray, lead_rank: np.ndarray, n_suffixes: np.ndarray
) -> list[np.ndarray]:
    """Split runs sorted by lead into chunks of about ``SUFFIXES_PER_SORT`` suffixes, keeping each lead together."""
    lead_starts = np.flatnonzero(run_start_mask(lead_rank))
    split_points = lead_starts[
        run_start_mask(np.cumsum(n_suffixes)[lead_starts] // SUFFIXES_PER_SORT)
    ]
    return np.split(runs, split_points)[1:]


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Rank substrings of ``data`` by group, then by their bytes. Strings in a group must have the same length.

    A rank is the number of smaller strings, so equal strings share a rank. Each pass splits every unsorted partition
    three ways on one symbol of a random pivot, and only the partition equal to the pivot advances to the next symbol.
    """
    width = min(SYMBOL_BYTES, int(lengths.min()))
    symbols = substrings(data, width)
    rng = np.random.default_rng(0)
    _, partition, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[partition]
    active_idx = np.arange(len(starts))
    depth = np.zeros(len(starts), np.int64)
    while (is_unsorted := (sizes[partition] > 1) & (depth < lengths[active_idx])).any():
        active_idx = active_idx[is_unsorted]
        depth = depth[is_unsorted]
        partition = partition[is_unsorted]
        partition = (np.cumsum(np.bincount(partition) > 0) - 1)[partition]
        symbol = symbols[
            starts[active_idx] + np.minimum(depth, lengths[active_idx] - width)
        ]
        pivots = np.empty(partition.max() + 1, np.int64)
        shuffled = rng.permutation(len(active_idx))
        pivots[partition[shuffled]] = shuffled
        pivot = symbol[pivots[partition]]
        differs = symbol != pivot
        side = np.ones(len(active_idx), np.int64)
        side[differs] = 2 * (symbol[differs] > pivot[differs])
        partition = 3 * partition + side
        sizes = np.bincount(partition, minlength=3 * len(pivots))
        rank[active_idx] += (sizes.reshape(-1, 3).cumsum(axis=1).ravel() - sizes)[
            partition
        ]
        depth += width * ~differs
    return rank


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = RaggedArray.of(chunk["text"])
        spans = MergedSpans.of(chunk["spans"], texts.bounds)
        doc_offsets = texts.bounds[spans.doc]
        cleaned_bytes = remove_byte_ranges(
            texts, doc_offsets + spans.starts, doc_offsets + spans.ends
        )
        counts = {"doc_id": chunk["doc_id"], "n_bytes": texts.lengths}
        yield pa.record_batch(
            {**counts, **spans.summary(len(chunk)), "kept": cleaned_bytes}
        )
