"""Tests for secret and PII detection against a Python regex reference.

All keys, passwords, addresses and numbers in this module are synthetic test data.
"""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from sparkscore.llm import queries
from sparkscore.llm.corpus import read_documents
from sparkscore.llm.personal_data import find_personal_data
from sparkscore.llm.secret_samples import build_labelled_samples
from sparkscore.llm.secret_scan import RandomnessModel, find_secrets
from tests.llm import made_up, plain

PII_FRAGMENTS = [
    *"_@.- (0😀",
    "a@b.c",
    "+1",
    "255",
    "256",
    "1.2.3",
    "4111111111111111",
    "555 0100",
]
SECRET_FRAGMENTS = [
    *'=: "😀\n',
    "Token",
    "API_key",
    "paſſword",
    "secret",
    "AKIA",
    "ABCDEF1",
    "abcdef12",
]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return RandomnessModel.fit(
        build_labelled_samples(read_documents(spark, corpus_dir))
    )


def check_base_spans(spark, scan_fn, patterns, fragments, long_texts):
    rng = random.Random(0)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *long_texts,
        *("".join(rng.choices(fragments, k=60)) for _ in range(600)),
    ]
    docs_df = made_up.documents(spark, dict(enumerate(texts)), untidy=True)
    rows = scan_fn(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert set(patterns) <= {span.kind for row in rows for span in row.spans}
    for row in rows:
        assert [tuple(span)[:3] for span in row.spans if span.base] == plain.base_spans(
            row.text, patterns
        )
        redacted_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        retained_text = row.text and "".join(
            char for pos, char in enumerate(row.text) if pos not in redacted_positions
        )
        assert (
            row.masked_text and row.masked_text.replace("[REDACTED]", "")
        ) == retained_text
    assert scan_fn(made_up.documents(spark, {})).collect() == []


def test_pii_base_spans_and_redaction(spark):
    long_texts = ["1 " * 50_000, "a@b" + ".c" * 50_000, "é x@example.org ﻿" * 5000]
    check_base_spans(
        spark, find_personal_data, plain.PII_PATTERNS, PII_FRAGMENTS, long_texts
    )


def test_secret_base_spans_and_redaction(spark, model):
    long_texts = ["a" * 100_000, "token=abcdefghijkl " * 3000]
    check_base_spans(
        spark,
        lambda df: find_secrets(df, model),
        plain.SECRET_PATTERNS,
        SECRET_FRAGMENTS,
        long_texts,
    )


def test_scans_long_non_matching_text_in_linear_time(spark):
    docs_df = made_up.documents(spark, {1: "a" * 2_000_000, 2: "7" * 2_000_000})
    rows = find_personal_data(docs_df).select("spans").collect()
    assert [row.spans for row in rows] == [[], []]


def test_pii_scoring_uses_checksums_and_context(spark):
    expected = {
        "pay to DE89 3704 0044 0532 0130 00 today": [("iban", 0.8)],
        "bank account GB82WEST12345698765432": [("iban", 1.0)],
        "bank account GB83WEST12345698765432": [],
        "SSN: 123-45-6789": [("ssn", 0.6)],
        "SSN: 000-45-6789": [],
        "shelf 123-45-6789": [],
        "call (212) 555-0100": [("local_phone", 0.6)],
        "call about order 212-555-0100": [],
        "host 10.0.0.1": [("ip", 0.9)],
        "version 10.0.0.1": [("ip", 0.3)],
    }
    rows = find_personal_data(
        made_up.documents(spark, dict(enumerate(expected)))
    ).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in rows
    } == expected


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters,
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 3], k=rng.randint(20, 40)))
        for n in range(600)
    ]
    identifiers = sorted(
        {
            name
            for name in [*dir(F), *dir(spark), *dir(spark.range(0))]
            if len(name) >= 16
        }
    )
    texts = dict(enumerate(f"use {token} here" for token in keys + identifiers))
    flagged_ids = {
        row.doc_id
        for row in find_secrets(made_up.documents(spark, texts), model).collect()
        if row.spans
    }
    assert len(identifiers) > 80
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) >= 0.97 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) <= 0.02 * len(identifiers)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.secret_scan, plain.SECRET_PATTERNS),
        (queries.personal_data, plain.PII_PATTERNS),
    ],
)
def test_scan_queries_match_reference(spark, corpus_dir, corpus_texts, query, kinds):
    rows = query(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in plain.base_spans(corpus_texts[row.doc_id], kinds)
        ]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]
        assert row.base_sha256 == plain.sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(row.spans.split(","))


@pytest.mark.parametrize(
    "query", [queries.secret_scan, queries.personal_data, queries.quality_rules]
)
def test_native_scan_plans_have_no_shuffle_or_python_udf(
    spark, corpus_dir, query, capsys
):
    query(spark, corpus_dir).explain()
    assert not re.search(
        r"Python|Arrow|Pandas|ENSURE_REQUIREMENTS", capsys.readouterr().out
    )
