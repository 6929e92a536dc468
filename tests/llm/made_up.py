"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from sparkscore.runtime import create_local_dataframe
from tests.llm.plain import Texts

VOCABULARY = [
    f"{prefix}{suffix}"
    for prefix in ("ka", "Lo", "mé", "nu", "ßi", "語", "😀")
    for suffix in range(40)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "One",
    "two words",
    "a\x00b \x00",
    f"{'x' * 40} {'x' * 41}",
    "no\xa0break",
]

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "spans",
    "kept",
    "start",
    "token",
    "tokens",
    "n_words",
    "length",
    "row",
    "count",
    "size",
    "`a.b`",
)


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, duplicate or delete words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[rng.choice(VOCABULARY)], [words[index]] * 2, []]
        )
    return " ".join(words)


def repetitive_texts() -> Texts:
    """Generate exact and near duplicates, shared passages of varying length, periodic texts and one very long text."""
    passage = random_text(1, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        passage.replace(" ", "\n\t"),
        f"{passage} {random_text(2, 9)} {passage}",
    ]
    texts += [
        apply_random_edits(random_text(3, 300), seed, 1 + seed % 9)
        for seed in range(20)
    ]
    shared_spans = [
        " ".join(random_text(4, 60).split()[n % 7 : 25 + n]) for n in range(30)
    ]
    texts += [
        f"{random_text(100 + n, 15)} {span} {random_text(200 + n, 15)}"
        for n, span in enumerate(shared_spans)
    ]
    texts += [
        *("a" * n for n in (199, 200)),
        "b" * 201,
        "c" * 5000,
        "ab " * 35,
        "cd " * 36,
        "uvw xyz " * 400,
    ]
    texts += [
        random_text(5, 30),
        f"{random_text(5, 30)} {random_text(6, 30)}",
        random_text(6, 30),
    ]
    texts.append(f"{random_text(7, 30_000)} {passage} {random_text(8, 50)}")
    return {3 * index - 20: text for index, text in enumerate(texts)}


def skewed_texts(n_docs: int = 900) -> Texts:
    """Generate a skewed corpus: most documents embed a shared line in unique text, and a third duplicate one document."""
    shared_line = random_text(9, 30)
    texts = {
        n: f"{random_text(n, 12)} {random_text(n % 5, 3)} {shared_line} {random_text(n % 7, 3)} {random_text(-n - 1, 12)}"
        for n in range(n_docs)
    }
    return texts | {n: texts[1] for n in range(0, n_docs, 3)}


def documents(spark: SparkSession, texts: Texts, untidy: bool = False) -> DataFrame:
    """Create a documents DataFrame. If ``untidy``, add duplicate rows, a null-ID row and conflicting column names."""
    rows = list(texts.items())
    if not untidy:
        return create_local_dataframe(spark, rows, "doc_id bigint, text string")
    df = create_local_dataframe(
        spark,
        [*rows, *rows[::7], (None, random_text(1, 70))],
        "doc_id bigint, text string",
    )
    return df.selectExpr(
        *[f"'other' AS {name}" for name in CONFLICTING_COLUMN_NAMES], "*"
    )
