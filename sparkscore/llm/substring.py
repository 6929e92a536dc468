"""Remove repeated word sequences using suffix automata.

The corpus is matched against itself. Candidate passages (see ``repeats``) are partitioned into shards of bounded
size, with all occurrences of a window in the same shard. A suffix automaton is built for each shard, passages
are streamed through it to compute matching statistics, and maximal spans above the threshold are removed.

Automata for the hottest shards are broadcast, up to a measured size budget, so their passages are matched without a
shuffle. Each remaining automaton is used only in the task that builds it, and only its results leave the task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lag,
    min_by,
    pmod,
    when,
    xxhash64,
)

from sparkscore.llm.batches import RaggedArray, Words, iter_chunks
from sparkscore.llm.corpus import (
    materialize,
    materialize_with_total,
    select_document_texts,
)
from sparkscore.llm.repeats import (
    SPANS_TYPE,
    MergedSpans,
    TokenWindows,
    with_spans,
    remove_byte_ranges,
)
from sparkscore.runtime import broadcast

WORD_BYTES = 8
SHARD_WORDS = 50_000
# An automaton has at most two states and three edges per word, and serializes to about 50 bytes per word.
BROADCAST_WORDS = 400_000
# Leads with at most this many runs are sharded by a document segment containing them, to keep duplicate passages whole.
MAX_NEIGHBOUR_RUNS = 32
SEGMENT_WORDS = 2048

_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared by 64-bit hash. All occurrences are removed, including those in
    the same document. The result has ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as word
    offsets, and the ``kept`` text with its original whitespace. Nothing is removed from null, empty or short texts.
    Rows without an id are dropped, and duplicate rows count as a single document. ``shard_words`` and
    ``broadcast_words`` limit memory usage and do not affect the result.
    """
    texts = select_document_texts(docs)
    windows = TokenWindows(
        min_words, lambda column: Words.of(column).hashes(), WORD_BYTES
    )
    passages = windows.with_tokens(_build_passages(windows.runs(texts)), texts)
    passages, n_bytes = materialize_with_total(passages, F.length("tokens"))
    shard = pmod(
        xxhash64(coalesce("home", "lead")), n_bytes // (WORD_BYTES * shard_words) + 1
    )
    remaining_passages, duplicate_spans = windows.without_crowds(passages)
    sharded = remaining_passages.select(
        "doc_id", "start", "tokens", shard.alias("shard")
    )

    hot_shards = _select_hot_shards(
        sharded, broadcast_words // shard_words, broadcast_words
    )
    matched = _match_by_shuffle(
        sharded.filter(~col("shard").isin(hot_shards)), min_words
    )
    if hot_shards:
        matched = matched.union(
            _match_by_broadcast(
                sharded.filter(col("shard").isin(hot_shards)), min_words
            )
        )
    spans = matched.select("doc_id", col("start").alias("origin"), inline("spans"))
    spans = spans.selectExpr(
        "doc_id", "origin + start AS start", "origin + end AS end"
    ).union(duplicate_spans)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept string"
    return with_spans(texts, spans.union(windows.echo_spans(passages))).mapInArrow(
        _remove_spans, schema
    )


def _build_passages(runs: DataFrame) -> DataFrame:
    """Select runs with a shared lead, give rare leads a ``home`` shard key, and merge adjacent runs that share it."""
    segment_key = xxhash64("doc_id", expr(f"start div {SEGMENT_WORDS}"))
    shard_key = when(count("*") <= MAX_NEIGHBOUR_RUNS, F.min(segment_key)).alias("home")
    shared_leads = (
        runs.groupBy("lead")
        .agg(shard_key, F.sum("copies").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_continuation = (
        (lag("home").over(doc_window) == col("home"))
        & (lag(expr("start + n_windows")).over(doc_window) == col("start"))
        & (col("copies") == 1)
    )
    flagged_runs = runs.join(shared_leads, "lead").withColumn(
        "opens", when(is_continuation, 0).otherwise(1)
    )
    first_run_aggs = [
        min_by(name, "start").alias(name)
        for name in ("start", "copies", "home", "lead", "lead_at")
    ]
    numbered_runs = flagged_runs.withColumn("passage", F.sum("opens").over(doc_window))
    passages = numbered_runs.groupBy("doc_id", "passage").agg(
        *first_run_aggs, F.sum("n_windows").alias("n_windows")
    )
    return passages.drop("passage")


def _distinct_passages(passages: DataFrame) -> DataFrame:
    return passages.groupBy("shard", "tokens").agg((count("*") > 1).alias("is_copied"))


def _select_hot_shards(
    passages: DataFrame, max_shards: int, max_words: int
) -> list[int]:
    """Return the shards with the most words to stream, up to a total of ``max_words`` in their distinct passages."""
    passage_sizes = passages.select(
        "shard", xxhash64("tokens").alias("digest"), F.length("tokens").alias("size")
    )
    shard_sizes = passage_sizes.groupBy(*passage_sizes.columns).count().groupBy("shard")
    shard_sizes = shard_sizes.agg(
        F.sum("size").alias("indexed"), expr("sum(size * count) AS streamed")
    )
    hot_shards = (
        shard_sizes.orderBy(desc("streamed"), "shard").limit(max_shards).collect()
    )
    cumulative_bytes = accumulate(row.indexed for row in hot_shards)
    return [
        row.shard
        for row, n_bytes in zip(hot_shards, cumulative_bytes)
        if n_bytes <= WORD_BYTES * max_words
    ]


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    automata_df = (
        _distinct_passages(passages)
        .groupBy("shard")
        .applyInArrow(_build_serialized_automaton, "shard bigint, tables binary")
    )
    with broadcast(passages.sparkSession, dict(automata_df.collect())) as automata:
        match_batches = partial(
            _stream_passages, automata=automata, min_words=min_words
        )
        schema = f"doc_id bigint, start bigint, spans {SPANS_TYPE}"
        return materialize(
            passages.sortWithinPartitions("shard").mapInArrow(match_batches, schema)
        )


def _match_by_shuffle(passages: DataFrame, min_words: int) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        spans = [
            automaton.repeated_spans(words, min_words)
            for words in _iter_word_lists(shard["tokens"].combine_chunks())
        ]
        return shard.select(["shard", "digest"]).append_column(
            "spans", pa.array(spans, _SPAN_LIST_TYPE)
        )

    digest = xxhash64("tokens").alias("digest")
    shards = _distinct_passages(passages).select("*", digest).groupBy("shard")
    matches = shards.applyInArrow(
        match_shard, f"shard bigint, digest bigint, spans {SPANS_TYPE}"
    )
    occurrences = passages.select("doc_id", "start", "shard", digest)
    return materialize(
        occurrences.join(matches, ["shard", "digest"]).select(
            "doc_id", "start", "spans"
        )
    )


def _iter_word_lists(tokens: pa.Array) -> Iterator[list[int]]:
    return (row.tolist() for row in RaggedArray.of(tokens, np.uint64).rows())


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        zip(
            _iter_word_lists(shard["tokens"].combine_chunks()),
            shard["is_copied"].to_pylist(),
        )
    )


def _build_serialized_automaton(shard: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "tables": [pickle.dumps(vars(_build_automaton(shard)))],
        }
    )


def _stream_passages(
    batches: Iterable[pa.RecordBatch], automata: Broadcast, min_words: int
) -> Iterator[pa.RecordBatch]:
    loaded_shard = automaton = None
    for batch in batches:
        spans = []
        for shard, words in zip(
            batch["shard"].to_pylist(), _iter_word_lists(batch["tokens"])
        ):
            if shard != loaded_shard:
                loaded_shard = shard
                automaton = SuffixAutomaton(**pickle.loads(automata.value[shard]))
            spans.append(automaton.repeated_spans(words, min_words))
        yield batch.select(["doc_id", "start"]).append_column(
            "spans", pa.array(spans, _SPAN_LIST_TYPE)
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        spans = MergedSpans.of(chunk["spans"], words.bounds)
        first_idx = words.bounds[spans.doc] + spans.starts
        last_idx = words.bounds[spans.doc] + spans.ends - 1
        cleaned_texts = remove_byte_ranges(
            RaggedArray.of(chunk["text"]), words.starts[first_idx], words.ends[last_idx]
        ).cast(pa.string())
        counts = {"doc_id": chunk["doc_id"], "n_words": np.diff(words.bounds)}
        yield pa.record_batch(
            {**counts, **spans.summary(len(chunk)), "kept": cleaned_texts}
        )


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every substring of a shard's passages and tracks which states represent repeated substrings."""

    edges: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    occurs_twice: list[bool]

    @classmethod
    def of(cls, passages: Iterable[tuple[Sequence[int], bool]]) -> SuffixAutomaton:
        """Build from distinct passages of non-negative word ids, each flagged if it is duplicated in the corpus."""
        edges = [{}]
        links = [-1]
        lengths = [0]
        occurs_twice = [True]
        last = 0
        for passage_idx, (words, is_duplicate) in enumerate(passages):
            for word in (*words, -1 - passage_idx):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                target = links[last] = edges[state][word]
                if lengths[target] > lengths[state] + 1:
                    clone = len(edges)
                    edges.append(edges[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    links[target] = links[last] = clone
                    while state >= 0 and edges[state][word] == target:
                        edges[state][word] = clone
                        state = links[state]
            occurs_twice += [is_duplicate] * (len(edges) - len(occurs_twice))
        for link in links[1:]:
            occurs_twice[link] = True
        return cls(edges, links, lengths, occurs_twice)

    def matching_statistics(self, words: Iterable[int]) -> Iterator[int]:
        """Yield the length of the longest substring ending at each word that occurs at least twice in the shard."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        occurs_twice = self.occurs_twice
        state = match_length = 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length += state > 0
            yield match_length if occurs_twice[state] else lengths[links[state]]

    def repeated_spans(
        self, words: Iterable[int], min_words: int
    ) -> list[dict[str, int]]:
        """Return the maximal spans covered by matches of at least ``min_words`` words."""
        spans = []
        for end, length in enumerate(self.matching_statistics(words), 1):
            if length < min_words:
                continue
            if spans and end - length <= spans[-1]["end"]:
                spans[-1]["end"] = end
            else:
                spans.append({"start": end - length, "end": end})
        return spans
