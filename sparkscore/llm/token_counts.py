"""Count greedy longest-match word pieces in linear time, without materializing the pieces.

The vocabulary is a trie over UTF-8 bytes, with word-initial pieces prefixed by a space. When a node has no edge
for the next byte, its failure link points to the suffix left after popping the longest matching pieces.
The number of popped pieces is precomputed, so no backtracking is needed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sparkscore.llm.batches import RaggedArray, iter_chunks
from sparkscore.llm.expressions import null_to_empty
from sparkscore.llm.tokenizing import read_vocabulary_file
from sparkscore.llm.word_memo import WordCache, cache_per_worker

_ROOT, _NO_LINK = 0, -1


def read_pieces(spark: SparkSession, path: str) -> list[bytes]:
    """Read the vocabulary from a ``vocab.txt`` or from a WordPiece or byte-level BPE tokenizer JSON file."""
    text = read_vocabulary_file(spark, path)
    model = (
        json.loads(text)["model"]
        if path.endswith(".json")
        else {"vocab": text.split(), "type": "WordPiece"}
    )
    if model["type"] == "WordPiece":
        prefix = model.get("continuing_subword_prefix", "##")
        return [
            (piece[len(prefix) :] if piece.startswith(prefix) else f" {piece}").encode()
            for piece in model["vocab"]
        ]
    # Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }
    if (
        model["type"] != "BPE"
        or model.get("end_of_word_suffix")
        or not set("".join(model["vocab"])) <= set(char_to_byte)
    ):
        raise ValueError(
            f"{path} is neither a word-piece nor a byte-level vocabulary that marks the starts of words"
        )
    return [bytes(map(char_to_byte.get, piece)) for piece in model["vocab"]]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add an ``n_tokens`` column, replacing any existing column with that name.

    Words are split on ASCII whitespace. A word that cannot be tokenized counts as one unknown token, and null or blank
    text has zero tokens. Each row is counted independently, including duplicate rows and rows without an id.
    """
    tables = vars(LongestMatchAutomaton.of(pieces))
    get_cache = cache_per_worker(
        docs.sparkSession,
        tables,
        lambda fields: WordCache(LongestMatchAutomaton(**fields).count_each),
    )

    @arrow_udf("bigint")
    def n_tokens(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            totals = [np.empty(0, np.int64)]
            for chunk in iter_chunks([pa.record_batch({"text": texts})]):
                counts = get_cache().by_text(chunk["text"])
                totals.append(
                    np.diff(
                        np.append(0, np.cumsum(counts.values, dtype=np.int64))[
                            counts.bounds
                        ]
                    )
                )
            yield pa.array(np.concatenate(totals))

    return docs.withColumn("n_tokens", n_tokens(null_to_empty("text")))


@dataclass(frozen=True)
class LongestMatchAutomaton:
    """A trie with ``edges`` keyed by ``node << 8 | byte``, plus a failure link and popped-piece count per node."""

    edges: dict[int, int]
    links: list[int]
    n_popped: list[int]

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> LongestMatchAutomaton:
        """Build the trie breadth-first, so each node's failure link can be derived from its parent's."""
        pieces = set(pieces)
        prefixes = {
            piece[:length] for piece in pieces for length in range(1, len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate([b"", *sorted(prefixes, key=len)])
        }
        edges = {
            nodes[prefix[:-1]] << 8 | prefix[-1]: node
            for prefix, node in nodes.items()
            if prefix
        }
        links, n_popped = [_NO_LINK], [0]
        for prefix in list(nodes)[1:]:
            if prefix in pieces:
                link, n_pieces = _ROOT, 1
            else:
                parent, byte = nodes[prefix[:-1]], prefix[-1]
                fallback = links[parent]
                n_pieces = n_popped[parent]
                while fallback != _NO_LINK and fallback << 8 | byte not in edges:
                    fallback, n_pieces = links[fallback], n_pieces + n_popped[fallback]
                link = edges.get(fallback << 8 | byte, _NO_LINK)
            links.append(link)
            n_popped.append(n_pieces)
        return cls(edges, links, n_popped)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in the word, or 1 if it cannot be tokenized."""
        edges = self.edges
        links = self.links
        n_popped = self.n_popped
        node, n_pieces = _ROOT, 0
        for byte in b" " + word:
            while (child := edges.get(node << 8 | byte)) is None:
                n_pieces += n_popped[node]
                node = links[node]
                if node == _NO_LINK:
                    return 1
            node = child
        while node > _ROOT:
            n_pieces += n_popped[node]
            node = links[node]
        return n_pieces if node == _ROOT else 1

    def count_each(self, words: list[bytes]) -> RaggedArray:
        """Return one row per word containing its token count."""
        return RaggedArray(
            np.fromiter(map(self.count, words), np.uint32), np.arange(len(words) + 1)
        )
