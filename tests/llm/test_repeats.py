"""Tests for suffix-array and suffix-automaton substring deduplication against brute-force window counts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from sparkscore.llm import queries
from sparkscore.llm.batches import RaggedArray
from sparkscore.llm.corpus import select_document_texts
from sparkscore.llm.repeats import MAX_VARIANTS, TokenWindows
from sparkscore.llm.substring import SuffixAutomaton, remove_repeated_words
from sparkscore.llm.suffix_array import multikey_quicksort, remove_repeated_bytes
from tests.llm import made_up, plain


def expected_bytes(texts, min_length):
    return plain.remove_repeats(
        {doc_id: (text or "").encode() for doc_id, text in texts.items()}, min_length
    )


def expected_words(texts, min_length):
    return plain.remove_repeats(
        {doc_id: tuple(plain.words(text)) for doc_id, text in texts.items()}, min_length
    )


def check_bytes(spark, texts, min_length, untidy=False):
    rows = remove_repeated_bytes(
        made_up.documents(spark, texts, untidy), min_length
    ).collect()
    assert len(rows) == len(texts)
    actual = {
        r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), list(r.kept)) for r in rows
    }
    assert actual == expected_bytes(texts, min_length)


def check_words(spark, texts, min_length, untidy=False, **size_limits):
    rows = remove_repeated_words(
        made_up.documents(spark, texts, untidy), min_length, **size_limits
    ).collect()
    assert len(rows) == len(texts)
    actual = {
        r.doc_id: (r.n_words, r.n_removed, len(r.spans), plain.words(r.kept))
        for r in rows
    }
    assert actual == expected_words(texts, min_length)


def random_binary_texts(separator: str) -> plain.Texts:
    rng = random.Random(0)
    return {
        doc_id: separator.join(rng.choices("ab", k=rng.randrange(120)))
        for doc_id in range(150)
    }


def test_multikey_quicksort_ranks_match_builtin_sort():
    rng = np.random.default_rng(0)
    data = rng.choice(np.array([0, 97, 255], np.uint8), 4000, p=[0.98, 0.01, 0.01])
    starts = rng.integers(3800, size=1500)
    groups = rng.integers(3, size=1500)
    lengths = np.array([45, 100, 131])[groups]
    keys = [
        (group, data[start : start + length].tobytes())
        for group, start, length in zip(groups, starts, lengths)
    ]
    sorted_keys = sorted(keys)
    assert multikey_quicksort(data, starts, lengths, groups).tolist() == [
        sorted_keys.index(key) for key in keys
    ]


def test_matching_statistics_return_longest_repeated_suffix_lengths():
    rng = random.Random(0)
    passages = [(rng.choices(range(3), k=30), index == 2) for index in range(5)]
    automaton = SuffixAutomaton.of(passages)

    def count_occurrences(ngram):
        return sum(
            1 + is_duplicated
            for tokens, is_duplicated in passages
            for pos in range(30)
            if tokens[pos : pos + len(ngram)] == ngram
        )

    for words in [*(words for words, _ in passages), rng.choices(range(4), k=60)]:
        expected_lengths = [
            max(
                n
                for n in range(end + 1)
                if n == 0 or count_occurrences(words[end - n : end]) > 1
            )
            for end in range(1, len(words) + 1)
        ]
        assert list(automaton.matching_statistics(words)) == expected_lengths


def test_byte_dedup_handles_edge_cases(spark):
    check_bytes(spark, made_up.repetitive_texts(), 200, untidy=True)


def test_word_dedup_handles_edge_cases(spark):
    check_words(spark, made_up.repetitive_texts(), 35, untidy=True)


def test_byte_dedup_handles_skew_and_duplicate_documents(spark, like_a_cluster):
    check_bytes(spark, made_up.skewed_texts(), 200)


def test_word_dedup_handles_skew_when_some_shards_exceed_broadcast_limit(
    spark, like_a_cluster
):
    check_words(
        spark, made_up.skewed_texts(), 35, shard_words=20_000, broadcast_words=40_000
    )


def test_removes_random_repeats_over_binary_alphabet(spark):
    check_bytes(spark, random_binary_texts(""), 15)
    check_words(
        spark, random_binary_texts(" "), 15, shard_words=2000, broadcast_words=0
    )


def test_skew_handling_limits_distinct_runs_per_lead_key(spark):
    texts_df = select_document_texts(made_up.documents(spark, made_up.skewed_texts()))
    windows = TokenWindows(200, RaggedArray.of, 1)
    runs_df = windows.with_tokens(windows.runs(texts_df), texts_df)

    def get_max_variant_count(df):
        return (
            df.groupBy("lead")
            .agg(count_distinct("tokens").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )

    balanced_df, _ = windows.without_crowds(runs_df)
    assert (
        get_max_variant_count(balanced_df)
        <= MAX_VARIANTS
        < get_max_variant_count(runs_df)
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input(spark, remove):
    assert remove(made_up.documents(spark, {})).collect() == []


def test_suffix_array_query_matches_reference(spark, corpus_dir, corpus_texts):
    expected = {
        (doc_id, *counts, plain.sha256(bytes(retained_bytes)))
        for doc_id, (*counts, retained_bytes) in expected_bytes(
            corpus_texts, 200
        ).items()
    }
    assert (
        set(map(tuple, queries.suffix_array_dedup(spark, corpus_dir).collect()))
        == expected
    )


def test_substring_query_matches_reference(spark, corpus_dir, corpus_texts):
    expected = {
        (doc_id, n_words, n_removed, plain.sha256(" ".join(retained_words)))
        for doc_id, (n_words, n_removed, _, retained_words) in expected_words(
            corpus_texts, 35
        ).items()
    }
    assert (
        set(map(tuple, queries.substring_dedup(spark, corpus_dir).collect()))
        == expected
    )
