"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles at known offsets. A document span that meets the containment
threshold must contain one of the window's rarest shingles, so only these prefix shingles are joined with the corpus.
Each match aligns the window with the document; if the window is within bounds, containment is verified on the actual
words. Documents are never shuffled, and only a fixed-size bitmap filter is broadcast without a size check.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from sparkscore.llm.batches import (
    RaggedArray,
    Words,
    iter_chunks,
    concat_ranges,
    window_hashes,
)
from sparkscore.llm.corpus import materialize, select_document_texts
from sparkscore.llm.expressions import let, null_to_empty, running, total
from sparkscore.operators.joins import LookupTable
from sparkscore.runtime import broadcast

# After lower-casing A-Z, every ASCII character other than a-z and 0-9 separates words.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(
    code
    for code in range(128)
    if chr(code) not in string.ascii_lowercase + string.digits
)
FILTER_BITS = 26


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find document spans that match a word window of a ``benchmark`` item (``item_id``, ``text``).

    An item shorter than ``window_words`` words is a single window, and an item with no words has none. A window
    matches when the fraction of its shingles found at the expected offsets is at least ``containment``; 1 requires
    an exact word match.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by matches), the matched word ``spans`` and the sorted
    ``item_ids`` as strings. Null text has no words. Rows sharing an item id are treated as one item; an item with a
    null id still matches but is not listed. Documents with a null id are dropped, and duplicate rows count once.
    """
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    shingles = materialize(
        _window_shingles(benchmark, window_words, shingle_words, containment)
    )
    with broadcast(spark, _build_bitmap_filter(shingles)) as bitmap_filter:
        counts = texts.mapInArrow(
            partial(_count_shingles, wanted=bitmap_filter), "token bigint, n bigint"
        )
        prefixes = materialize(
            _select_prefix_shingles(
                shingles, counts.groupBy("token").agg(F.sum("n").alias("n"))
            )
        )
    with broadcast(spark, _build_bitmap_filter(prefixes)) as bitmap_filter:
        schema = "doc_id bigint, n_words bigint, probes array<struct<token: bigint, position: bigint, context: binary>>"
        scanned = materialize(
            texts.mapInArrow(
                partial(_probe_documents, wanted=bitmap_filter, reach=window_words - 1),
                schema,
            )
        )

    probes = scanned.select("doc_id", "n_words", inline("probes"))
    candidates = LookupTable(prefixes, ["token"]).join_to(
        probes, "inner", salt_by="doc_id"
    )
    in_bounds = candidates.withColumn("start", expr("position - offset")).filter(
        "start BETWEEN 0 AND n_words - length"
    )
    matches = in_bounds.filter(
        _count_contained_shingles(window_words - 1) >= col("n_needed")
    )
    hits = matches.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", expr("start + length AS end")))).alias(
            "spans"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    spans, item_ids = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    joined = scanned.join(hits, "doc_id", "left")
    return joined.select(
        "doc_id", "n_words", _covered_length(spans).alias("n_hit"), spans, item_ids
    )


def _window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per item, window (``text``, ``length``) and shingle (``offset``, ``width``, ``token``)."""

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, window_words))
        )

    def hash_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"], SEPARATORS).hashes()
            widths = np.minimum(words.lengths, shingle_words)
            for width in np.unique(widths).tolist():
                starts = concat_ranges(
                    words.bounds[:-1][widths == width],
                    words.lengths[widths == width] - width + 1,
                )
                row, tokens = words.row_of(starts), window_hashes(words.values, width)[
                    starts
                ].view(np.int64)
                shingles = {
                    "length": words.lengths[row],
                    "offset": starts - words.bounds[row],
                    "width": widths[row],
                }
                windows = {name: chunk[name].take(row) for name in ("item_id", "text")}
                yield pa.record_batch({**windows, **shingles, "token": tokens})

    lowered = translate(
        null_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    window = explode(
        let(regexp_extract_all(lowered, lit(WORD_PATTERN), 0), sliding_windows)
    ).alias("text")
    windows = (
        benchmark.select(col("item_id").cast("string"), window)
        .filter("text <> ''")
        .distinct()
    )
    schema = "item_id string, text string, length bigint, offset bigint, width bigint, token bigint"
    n_needed = ceil(
        lit(containment).cast("decimal(7, 6)") * expr("length - width + 1")
    ).cast("bigint")
    return windows.mapInArrow(hash_shingles, schema).withColumn("n_needed", n_needed)


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles by corpus frequency, where a match may miss at most k."""
    by_frequency = Window.partitionBy("item_id", "text").orderBy(
        asc_nulls_first("n"), "token", "offset"
    )
    ranked = shingles.join(counts, "token", "left").withColumn(
        "n_rarer", row_number().over(by_frequency) - 1
    )
    return ranked.filter("n_rarer <= length - width + 1 - n_needed").select(
        *shingles.columns
    )


def _build_bitmap_filter(shingles: DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the distinct shingle widths and a bitmap indexed by the high bits of each token.

    A denser bitmap only lets more false positives through; it does not affect the result.
    """
    slot = shiftrightunsigned("token", 64 - FILTER_BITS)
    cells = shingles.withColumn("slot", slot).groupBy(
        expr("slot div 64 AS cell"), "width"
    )
    cell_masks = cells.agg(
        expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    np.bitwise_or.at(
        bitmap, cell_masks["cell"].to_numpy(), cell_masks["bits"].to_numpy()
    )
    return cell_masks["width"].unique().to_pylist(), bitmap.view(np.uint64)


def _filter_shingles(
    words: RaggedArray, wanted: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``words`` and tokens of shingles that pass the bitmap filter, sorted by position."""
    widths, bitmap = wanted.value
    candidates = [np.empty((2, 0), np.int64)]
    for width in widths:
        tokens = window_hashes(words.values, width)
        slots = tokens >> (64 - FILTER_BITS)
        starts = np.flatnonzero(bitmap[(slots >> 6).view(np.int64)] >> (slots & 63) & 1)
        starts = starts[starts + width <= words.bounds[words.row_of(starts) + 1]]
        candidates.append(np.stack([starts, tokens[starts].view(np.int64)]))
    positions, tokens = np.concatenate(candidates, axis=1)
    order = np.argsort(positions)
    return positions[order], tokens[order]


def _count_shingles(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        _, tokens = _filter_shingles(
            Words.of(chunk["text"], SEPARATORS, lower=True).hashes(), wanted
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "n"]
        )


def _probe_documents(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate prefix shingles, with up to ``reach`` words on each side of their first word."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"], SEPARATORS, lower=True)
        hashes = words.hashes()
        starts, tokens = _filter_shingles(hashes, wanted)
        doc_start = words.bounds[hashes.row_of(starts)]
        doc_end = words.bounds[hashes.row_of(starts) + 1]
        snippets = words.stretches(
            np.maximum(starts - reach, doc_start),
            np.minimum(starts + reach + 1, doc_end),
        )
        contexts = pa.array(snippets, pa.binary())
        structs = pa.StructArray.from_arrays(
            [tokens, starts - doc_start, contexts], ["token", "position", "context"]
        )
        probes = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds).astype(np.int32), structs
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_words": hashes.lengths, "probes": probes}
        )


def _count_contained_shingles(reach: int) -> Column:
    """Count the window's shingles that match the document when the window is aligned at word ``start``."""
    context = regexp_extract_all(col("context").cast("string"), lit(WORD_PATTERN), 0)
    slice_start = least("position", lit(reach)) - col("offset") + 1
    word_matches = zip_with(
        F.slice(context, slice_start, col("length")),
        split("text", " "),
        lambda x, y: x == y,
    )

    def count_matching_shingles(flags: Column) -> Column:
        offsets = sequence(lit(1), expr("length - width + 1"))
        return size(
            F.filter(
                offsets, lambda offset: array_min(F.slice(flags, offset, col("width")))
            )
        )

    return when(slice_start > 0, let(word_matches, count_matching_shingles))


def _covered_length(spans: Column) -> Column:
    def incremental_coverage(max_ends: Column) -> Column:
        return transform(
            max_ends,
            lambda end, i: end - greatest(spans[i].start, get(max_ends, i - 1)),
        )

    return total(let(running(spans.end, greatest), incremental_coverage))
