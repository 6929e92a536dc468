"""Test that the Spark queries match their SQL definitions."""

from __future__ import annotations

import duckdb
import pytest

from sparkscore.llm import definitions, queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, definitions.WORDS_WITHOUT_REPEATS),
        (queries.benchmark_decontamination, definitions.BENCHMARK_HITS),
    ],
    ids=["substring_dedup", "benchmark_decontamination"],
)
def test_query_matches_sql_definition(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, corpus_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
