"""Test benchmark decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import pyarrow.parquet as pq

from sparkscore.llm import queries
from sparkscore.llm.decontamination import find_contamination
from sparkscore.runtime import create_local_dataframe
from tests.llm import made_up, plain

QUESTION = (
    "Which of the 7 rivers that cross the old town of Köln is the longest one in winter"
)
ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"Answer briefly: {QUESTION}?"),
    (3, "Two words"),
    (4, "ONE"),
    (5, "la " * 12),
    (6, None),
    (7, " ?! "),
    (None, "an item without an id"),
]
TEXTS = dict(
    enumerate(
        [
            *made_up.EDGE_CASE_TEXTS,
            QUESTION.upper(),
            QUESTION.replace(" ", ",\n"),
            " ".join(QUESTION.split()[:9]),
            " ".join(QUESTION.split()[9:]),
            " ".join(QUESTION.split()[3:13]),
            "la " * 9,
            "la " * 300,
            "This is an item without an id.",
            f"{made_up.random_text(0, 50_000)} {QUESTION}",
        ]
    )
)


def collect_contamination(spark, texts, items, untidy=False, **options):
    benchmark_df = create_local_dataframe(spark, items, "item_id bigint, text string")
    rows = find_contamination(
        made_up.documents(spark, texts, untidy), benchmark_df, **options
    ).collect()
    assert len(rows) == len(texts)
    return {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in rows}


def test_edge_cases_match_reference_without_broadcast(spark, like_a_cluster):
    assert collect_contamination(
        spark, TEXTS, ITEMS, untidy=True
    ) == plain.contamination(TEXTS, ITEMS)


def test_partial_containment_tolerates_one_changed_word(spark):
    texts = {
        1: "so a b c d X f g h i j",
        2: "a b X d e f X h i j",
        3: "X b c d e f g h i j",
    }
    hits = collect_contamination(
        spark, texts, [(1, "a b c d e f g h i j")], containment=0.6
    )
    assert hits == {1: (11, 10, ["1"]), 2: (10, 0, []), 3: (10, 10, ["1"])}


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_contamination(spark, {1: "some text"}, []) == {1: (2, 0, [])}
    assert collect_contamination(spark, {}, ITEMS) == {}


def test_query_matches_reference(spark, corpus_dir, corpus_texts):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            plain.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in plain.contamination(
            corpus_texts, items
        ).items()
    }
    assert any(row[-1] for row in expected)
    assert (
        set(map(tuple, queries.benchmark_decontamination(spark, corpus_dir).collect()))
        == expected
    )
