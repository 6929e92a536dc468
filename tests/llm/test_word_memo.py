"""Test that WordCache returns the same results as the wrapped function, regardless of evictions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from sparkscore.llm.batches import RaggedArray
from sparkscore.llm.word_memo import WordCache


def spelled(words: list[bytes]) -> RaggedArray:
    stripped_words = [word.replace(b"-", b"") for word in words]
    return RaggedArray.with_lengths(
        np.frombuffer(b"".join(stripped_words), np.uint8),
        [len(word) for word in stripped_words],
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"slot_bits": 2}, {"max_bytes": 0}, {"slot_bits": 5, "max_bytes": 2000}],
)
def test_slot_collisions_and_cache_resets_do_not_change_results(limits):
    rng = random.Random(0)
    cache = WordCache(spelled, **limits)
    assert cache.by_text(pa.array(["", " "])).lengths.tolist() == [0, 0]
    for _ in range(50):
        texts = [
            "".join(rng.choices("abé- \n", k=rng.randrange(200))) for _ in range(4)
        ]
        actual = [
            bytes(row.tolist()).decode()
            for row in cache.by_text(pa.array(texts)).rows()
        ]
        assert actual == ["".join(text.replace("-", "").split()) for text in texts]


def test_cached_words_are_not_recomputed():
    computed_words = []
    cache = WordCache(lambda words: computed_words.extend(words) or spelled(words))
    cache.by_text(pa.array(["to be or not to be"]))
    cache.by_text(pa.array(["not to", "ask"]))
    assert sorted(computed_words) == [b"ask", b"be", b"not", b"or", b"to"]
