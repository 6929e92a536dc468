"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from sparkscore.llm.batches import RaggedArray, iter_chunks, concat_ranges
from sparkscore.llm.corpus import select_document_texts
from sparkscore.llm.word_memo import WordCache, cache_per_worker
from sparkscore.sources import files

WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" \x01 "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local ``TOKENIZER_DIR`` directory."""
    return f"{folder or 'file://' + str(Path(os.environ['TOKENIZER_DIR']).absolute())}/{name}"


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file as text. Tasks receive it by broadcast, so executors do not need a copy of the file."""
    return files.read_bytes(spark, path).decode()


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document without adding special tokens, append ``end_id``, and split every ``max_tokens`` tokens.

    The result has ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    as little-endian uint32 values. Null or empty text produces only ``end_id``. Rows without an id are dropped,
    and duplicate rows count as a single document.
    """
    encoder = cache_per_worker(
        docs.sparkSession,
        read_vocabulary_file(docs.sparkSession, tokenizer_path),
        _Encoder,
    )
    tokenize_batches = partial(
        _tokenize_and_split, encoder=encoder, end_id=end_id, max_tokens=max_tokens
    )
    texts = select_document_texts(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], _Encoder],
    end_id: int,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        encoded = encoder().encode(chunk["text"])
        docs = RaggedArray.with_lengths(
            np.insert(encoded.values, encoded.bounds[1:], end_id).astype("<u4"),
            encoded.lengths + 1,
        )
        n_pieces = -(-docs.lengths // max_tokens)
        doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(docs.lengths[doc_idx] - piece_idx * max_tokens, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_tokens,
                "length": lengths,
                "ids": RaggedArray.with_lengths(docs.values, lengths).to_binary(),
            }
        )


class _Encoder:
    """Encodes texts, caching token ids per word if the tokenizer marks word ends and drops whitespace."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates a single core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids = self._each([_WORD_SEPARATOR.decode()]).values
        marks_word_ends = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        drops_whitespace = np.array_equal(
            self._each([" a\tb\n\v\f\r c "]).values, self._each(["a", "b", "c"]).values
        )
        self._memo = (
            WordCache(self._many_words)
            if marks_word_ends and drops_whitespace
            else None
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return (
            self._memo.by_text(texts) if self._memo else self._each(texts.to_pylist())
        )

    def _each(self, texts: list[str]) -> RaggedArray:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return RaggedArray.with_lengths(
            np.fromiter(chain.from_iterable(ids), np.uint32), [len(row) for row in ids]
        )

    def _many_words(self, words: list[bytes]) -> RaggedArray:
        """Encode words in separator-delimited batches, then strip the separators. Costs half as much as ``_each``."""
        starts = range(0, len(words), WORDS_PER_CALL)
        ids = self._each(
            [
                _WORD_SEPARATOR.join([*words[i : i + WORDS_PER_CALL], b""]).decode()
                for i in starts
            ]
        ).values
        separator_idx = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(separator_idx) != len(words):
            return self._each([word.decode() for word in words])
        return RaggedArray(
            np.delete(ids, separator_idx),
            np.append(0, separator_idx - np.arange(len(words))),
        )
