"""Tests for quality rules against reference counts and labelled documents. The spam text is synthetic test data."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from sparkscore.llm import queries
from sparkscore.llm.quality import assess_quality, first_line_violation
from tests.llm import made_up, plain

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
PARAGRAPH = f"{made_up.random_text(0, 40)}."
EXPECTED_FAILURE_REASONS = {
    PARAGRAPH: None,
    "": None,
    "It costs $5 & lasts a week.": None,
    f"{PARAGRAPH} Our privacy policy says so.": None,
    "Home | News | Sport | Weather.": "navigation",
    "« Back to top": "navigation",
    "All rights reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP$$$": "punctuation",
    "so so so so so good good good good.": "stutter",
}


def test_line_rules_report_expected_failure_reasons(spark):
    lines_df = made_up.documents(spark, dict(enumerate(EXPECTED_FAILURE_REASONS)))
    assert (
        dict(lines_df.select("text", first_line_violation(col("text"))).collect())
        == EXPECTED_FAILURE_REASONS
    )


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    borderline_text = made_up.random_text(1, 60)[: len(PARAGRAPH) + 1]
    texts = {
        1: f"Home\n{PARAGRAPH}\n\nAll rights reserved.",
        2: f"{PARAGRAPH}\n{borderline_text}",
        3: f"{PARAGRAPH}\n{borderline_text}x",
        4: "Short.",
    }
    rows = assess_quality(made_up.documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.base_failed for row in rows] == [False, False, False, True]
    assert [row.kept for row in rows] == [True, True, False, False]
    assert (rows[0].clean_text, rows[0].line_faults) == (
        f"{PARAGRAPH}\n",
        ["navigation", "boilerplate"],
    )


def test_quality_metrics_match_reference_on_edge_cases(spark):
    edge_cases = {
        901: "a " * 8,
        902: "a " * 9,
        903: "x\n \n \nx\nx\r\n<#>",
        904: "x y. " * 50_000,
    }
    texts = made_up.repetitive_texts() | edge_cases
    docs_df = made_up.documents(spark, texts, untidy=True)
    rows = assess_quality(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert [tuple(row[name] for name in MEASURES) for row in rows] == [
        plain.quality_measures(row.text) for row in rows
    ]
    assert {row["a.b"] for row in rows} == {"other"}
    assert assess_quality(made_up.documents(spark, {})).collect() == []


def test_quality_query_matches_reference_and_agrees_with_labels(
    spark, corpus_dir, corpus_texts
):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.quality_rules(spark, corpus_dir).collect()
    }
    assert {doc_id: tuple(row)[1:7] for doc_id, row in rows_by_doc_id.items()} == {
        doc_id: plain.quality_measures(text) for doc_id, text in corpus_texts.items()
    }
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").drop_null().to_pylist()
    labelled_rows = [
        (rows_by_doc_id[label["doc_id"]], label["quality"]) for label in labels
    ]
    label_matches = [
        row.kept == is_high_quality
        for row, is_high_quality in labelled_rows
        if not row.base_failed
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches) > 0
