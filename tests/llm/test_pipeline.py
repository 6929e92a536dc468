"""Tests for each stage of the corpus pipeline. The credential and spam text are synthetic test data."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from sparkscore.llm.corpus import materialize
from tests.llm import made_up, plain


def paragraph(seed: int) -> str:
    return f"{made_up.random_text(seed, 200)}."


def test_each_stage_produces_expected_output_on_edge_cases(spark, corpus_dir):
    benchmark_text = next(
        text
        for text in pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
        if text
    )
    texts = {
        1: paragraph(1),
        2: f"{made_up.apply_random_edits(paragraph(1), 0, 2)}.",
        3: paragraph(1),
        4: f"{paragraph(2)} {' '.join(benchmark_text.split())}",
        5: f"{paragraph(3)} Use password=n0tARealPassw0rd now.",
        6: f"Home | Shop | Cart\n{paragraph(4)}",
        7: "WIN!! " * 50,
        8: None,
        9: "",
        10: f"{made_up.random_text(5, 20_000)}.",
    }
    docs_df = made_up.documents(spark, texts, untidy=True).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 4, 5, 6, 10],
        [1, 4, 5, 6, 10],
        [1, 5, 6, 10],
        [1, 5, 6, 10],
    ]

    expected_texts = {
        1: texts[1],
        5: f"{paragraph(3)} Use [REDACTED] now.",
        6: paragraph(4),
        10: texts[10],
    }
    assert {
        row.doc_id: (row.text, row.n_chars, row.kept, row.spans)
        for row in docs_df.collect()
    } == {
        doc_id: (text, len(text), "other", "other")
        for doc_id, text in expected_texts.items()
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir).collect()
    } == set(expected_texts)


def test_empty_input(spark, corpus_dir):
    docs_df = made_up.documents(spark, {})
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert docs_df.collect() == []


def test_run_packs_most_documents_and_drops_duplicate_low_quality_and_contaminated(
    spark, corpus_dir, corpus_texts
):
    packed_texts = {
        row.doc_id: corpus_texts[row.doc_id]
        for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    benchmark_items = [
        tuple(item.values())
        for item in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    assert (
        0.6 * len(corpus_texts) < len(packed_texts) == len(set(packed_texts.values()))
    )
    assert not any(plain.quality_measures(text)[-1] for text in packed_texts.values())
    assert not any(
        n_hit
        for _, n_hit, _ in plain.contamination(packed_texts, benchmark_items).values()
    )
