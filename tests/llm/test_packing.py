"""Test tokenization against the reference tokenizer, and packing against its invariants and a best-fit decreasing baseline."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkscore.llm import queries
from sparkscore.llm.packing import (
    EvolutionConfig,
    Island,
    assemble_sequences,
    pack_pieces,
)
from sparkscore.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from sparkscore.runtime import create_local_dataframe
from tests.llm import made_up

TEXTS = dict(
    enumerate(
        [
            *made_up.EDGE_CASE_TEXTS,
            "It's ΟΔΟΣ é ́x 12.5<|endoftext|>a\x1cb\x85c",
            "a \x01 b",
            made_up.random_text(0, 3000),
        ]
    )
)


def encode_texts(texts, tokenizer_name):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, name):
    pieces_df = tokenize_documents(
        made_up.documents(spark, TEXTS, untidy=True),
        resolve_tokenizer_path(name),
        1,
        64,
    )
    packed_df = pack_pieces(pieces_df, 64, EvolutionConfig(pool_pieces=50))
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    restored_tokens = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored_tokens[row.doc_id]) == 64 * row.piece
        restored_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored_tokens == encode_texts(TEXTS, name)


def test_evolutionary_packing_beats_best_fit_decreasing_and_is_partition_invariant(
    spark,
):
    rng, lengths = random.Random(0), []
    for _ in range(60):
        first = rng.randint(380, 490)
        second = rng.randint(251, 259)
        lengths += [first, second, 1000 - first - second]
    pieces_df = create_local_dataframe(
        spark, enumerate(lengths), "doc_id int, length int"
    ).selectExpr("*", "0 AS piece")
    rows, repartitioned_rows = (
        pack_pieces(df, 1000).collect() for df in (pieces_df, pieces_df.repartition(5))
    )
    assert sorted(rows) == sorted(repartitioned_rows)
    assert count_sequences(rows, 1000) < best_fit_decreasing(lengths, 1000)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="length from 1 to 10"):
        Island(np.array([3, 11]), 10, np.random.default_rng(0))


def test_empty_input(spark):
    assert queries.build_packing_plan(made_up.documents(spark, {})).collect() == []


def test_packing_query_matches_reference_pieces_and_sequence_count_bounds(
    spark, corpus_dir, corpus_texts
):
    expected = sorted(
        (doc_id, start // 4096, start, len(piece), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, token_ids in encode_texts(corpus_texts, "word_bpe_49k.json").items()
        for start in range(0, len(token_ids), 4096)
        for piece in [token_ids[start : start + 4096]]
    )
    rows = queries.best_fit_packing(spark, corpus_dir).collect()
    assert sorted(tuple(row)[:5] for row in rows) == expected
    lengths = [row.length for row in rows]
    assert (
        math.ceil(sum(lengths) / 4096)
        <= count_sequences(rows, 4096)
        <= best_fit_decreasing(lengths, 4096)
    )
