"""Tests for the longest-match automaton against a WordPiece tokenizer and brute-force prefix matching."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from sparkscore.llm import queries
from sparkscore.llm.token_counts import LongestMatchAutomaton, count_tokens, read_pieces
from sparkscore.llm.tokenizing import resolve_tokenizer_path
from tests.llm import made_up, plain


def greedy_count(text, pieces, max_piece_length):
    n_tokens = 0
    for word in plain.words(text):
        word_bytes, pos, n_pieces = f" {word}".encode(), 0, 0
        while length := next(
            (
                n
                for n in range(min(max_piece_length, len(word_bytes) - pos), 0, -1)
                if word_bytes[pos : pos + n] in pieces
            ),
            0,
        ):
            pos, n_pieces = pos + length, n_pieces + 1
        n_tokens += n_pieces if pos == len(word_bytes) else 1
    return n_tokens


@pytest.mark.parametrize("seed", range(5))
def test_counts_match_wordpiece_tokenizer(spark, tmp_path, seed):
    rng = random.Random(seed)

    def generate_word(max_length):
        return "".join(rng.choices("abéè", k=rng.randint(1, max_length)))

    vocabulary = sorted(
        {"[UNK]"}
        | {rng.choice(["", "##"]) + generate_word(4) for _ in range(20 + 30 * seed)}
    )
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: n for n, piece in enumerate(vocabulary)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary))
    pieces = read_pieces(spark, str(tmp_path / "pieces.json"))
    assert sorted(pieces) == sorted(read_pieces(spark, str(tmp_path / "vocab.txt")))
    automaton = LongestMatchAutomaton.of(pieces)
    for word in (generate_word(12) for _ in range(1000)):
        assert automaton.count(word.encode()) == len(tokenizer.encode(word).ids), word


def test_counts_match_reference_on_edge_cases(spark):
    pieces = {b" one", b" t", b"wo", b" x", b"x", b"xxx", b"xxxxy"}
    docs_df = made_up.documents(
        spark, dict(enumerate([*made_up.EDGE_CASE_TEXTS, "x" * 300_000])), untidy=True
    )
    rows = count_tokens(docs_df.selectExpr("*", "'old' AS n_tokens"), pieces).collect()
    assert len(rows) == docs_df.count()
    assert [row.n_tokens for row in rows] == [
        greedy_count(row.text, pieces, 5) for row in rows
    ]
    assert count_tokens(made_up.documents(spark, {}), pieces).collect() == []


def test_rejects_vocabulary_with_end_of_word_markers(spark):
    with pytest.raises(ValueError, match="marks the starts of words"):
        read_pieces(spark, resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_query_matches_reference(spark, corpus_dir, corpus_texts):
    pieces = set(read_pieces(spark, resolve_tokenizer_path("byte_bpe_50k.json")))
    assert {b" the", "é".encode(), b"\n"} <= pieces
    max_piece_length = max(map(len, pieces))
    expected = {
        doc_id: greedy_count(text, pieces, max_piece_length)
        for doc_id, text in corpus_texts.items()
    }
    assert dict(queries.token_counts(spark, corpus_dir).collect()) == expected
