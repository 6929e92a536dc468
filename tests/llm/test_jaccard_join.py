"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random

import pytest

from sparkscore.llm import queries
from sparkscore.llm.components import connected_components
from sparkscore.llm.jaccard_join import cluster_near_duplicates
from sparkscore.runtime import create_local_dataframe
from tests.llm import made_up, plain


def index_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {doc_id: tuple(rest) for doc_id, *rest in rows}


def near_duplicate_texts() -> plain.Texts:
    """Build near-duplicate clusters of varying size, a chain with dissimilar ends, and a pair at exactly 0.9 similarity."""
    texts = [*made_up.EDGE_CASE_TEXTS, *made_up.EDGE_CASE_TEXTS]
    texts += [
        made_up.apply_random_edits(
            made_up.random_text(n % 6, 20 + 37 * (n % 6)), n, n % 5
        )
        for n in range(240)
    ]
    texts += [
        " ".join(made_up.random_text(7, 400).split()[4 * n : 4 * n + 100])
        for n in range(40)
    ]
    texts += ["a b c d e f g h i j k l", "A b c d e f g h i j k", "a b c d e f g h i z"]
    texts += [
        made_up.random_text(8, 20_000),
        made_up.apply_random_edits(made_up.random_text(8, 20_000), 0, 100),
    ]
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    return dict(zip(doc_ids, texts))


def test_clusters_match_reference_on_edge_cases(spark):
    clusters_df = cluster_near_duplicates(
        made_up.documents(spark, near_duplicate_texts(), untidy=True), 3, 0.9
    )
    assert index_by_doc_id(clusters_df) == plain.similarity_components(
        near_duplicate_texts(), 3, "0.9"
    )


@pytest.mark.parametrize(("n_words", "similarity"), [(5, "0.8"), (1, "0.35")])
def test_tiling_large_groups_does_not_drop_or_duplicate_edges(
    spark, like_a_cluster, n_words, similarity
):
    clusters_df = cluster_near_duplicates(
        made_up.documents(spark, near_duplicate_texts()),
        n_words,
        float(similarity),
        side_sets=16,
    )
    assert index_by_doc_id(clusters_df) == plain.similarity_components(
        near_duplicate_texts(), n_words, similarity
    )


def test_clusters_match_reference_without_edge_counts(spark):
    clusters_df = cluster_near_duplicates(
        made_up.documents(spark, near_duplicate_texts()),
        3,
        0.9,
        count_links=False,
        side_sets=2,
    )
    assert index_by_doc_id(clusters_df) == {
        doc_id: row[:2]
        for doc_id, row in plain.similarity_components(
            near_duplicate_texts(), 3, "0.9"
        ).items()
    }


def test_empty_input(spark):
    assert cluster_near_duplicates(made_up.documents(spark, {})).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )


def test_jaccard_join_query_matches_reference(spark, corpus_dir, corpus_texts):
    expected = {
        doc_id: row[:2]
        for doc_id, row in plain.similarity_components(corpus_texts, 3, "0.9").items()
    }
    assert index_by_doc_id(queries.ngram_jaccard_join(spark, corpus_dir)) == expected
