"""Test the pairwise and iterative operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.operators import (
    cooccurrence,
    fixed_point,
    neighbours,
    prefix_filter,
    similarity,
)
from termloom.operators.related import related_documents
from termloom.queries import matrix, retrieval, sql
from tests.support import (
    to_multiset,
    compute_dense_tfidf,
    make_df,
    make_lexicon,
    settings,
    fetch_sql_rows,
    capture_stage_metrics,
)


def generate_similar_documents(seed=3):
    """Generate exact and near duplicates of varied length, plus a document with only the common term."""
    rng, documents = Random(seed), [{}]
    for length in [1, 2, 3, 5, 8, 12, 20, 40, 60] * 2:
        base_doc = {
            term: rng.choice([1, 1, 2, 9]) for term in rng.sample(range(1, 150), length)
        }
        for n_edits in (0, 0, 1, 2, 4):
            documents.append(
                base_doc | {rng.randrange(1, 150): 1 for _ in range(n_edits)}
            )
    cells = [
        (t, doc, freq)
        for doc, terms in enumerate(documents)
        for t, freq in terms.items()
    ]
    return cells + [(0, doc, 1) for doc in range(len(documents))]


def assert_exact_pairs(spark, min_cosine):
    cells = generate_similar_documents()
    doc_ids, _, vectors = compute_dense_tfidf(cells)
    cosines = np.triu(vectors @ vectors.T, 1)
    similar_pairs = np.argwhere(cosines.round(9) >= min_cosine)
    expected = {(doc_ids[a], doc_ids[b]): cosines[a, b] for a, b in similar_pairs}
    actual = similarity.similar_document_pairs(
        make_df(spark, cells), min_cosine
    ).collect()
    assert len(actual) == len(expected) > 0
    assert {
        (row.doc_id_a, row.doc_id_b): row.cosine for row in actual
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    ("min_cosine", "max_leading"), [(0.9, 32), (0.9, 3), (0.4, 8), (1.0, 32)]
)
def test_similar_pairs_match_brute_force(spark, monkeypatch, min_cosine, max_leading):
    monkeypatch.setattr(similarity, "MAX_LEADING_TERMS", max_leading)
    assert_exact_pairs(spark, min_cosine)


@pytest.mark.parametrize("plan", ["spark", "no_broadcasts"])
def test_vectors_with_hash_collisions_are_not_treated_as_duplicates(
    spark, monkeypatch, request, plan
):
    request.getfixturevalue(plan)
    monkeypatch.setattr(similarity, "_digest", lambda vector: F.xxhash64(vector) % 3)
    assert_exact_pairs(spark, 0.9)


def test_pairs_are_not_dropped_or_duplicated_across_tiles_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "MAX_LEADING_TERMS", 3)
    monkeypatch.setattr(similarity, "_ENTRIES_PER_TILE", 300)
    monkeypatch.setattr(prefix_filter, "_PLACES_AT_ONCE", 50)
    assert_exact_pairs(spark, 0.6)


def test_candidate_pairs_are_not_shuffled(spark):
    rng = Random(2)
    cells = [(term, doc, 1) for doc in range(2000) for term in rng.sample(range(30), 6)]
    stages = capture_stage_metrics(
        spark,
        lambda: similarity.find_similar_distinct_vectors(make_df(spark, cells))[
            0
        ].count(),
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= len(cells)


def assert_recommendation_quality(cells, recommendations, min_quality=0.9):
    doc_ids, _, vectors = compute_dense_tfidf(cells)
    cosines = vectors @ vectors.T
    index_by_doc = {doc_id: i for i, doc_id in enumerate(doc_ids)}
    np.fill_diagonal(cosines, 0)
    rankings_by_doc = defaultdict(list)
    for doc_id, rank, related_doc_id, cosine in sorted(recommendations):
        assert (
            0
            < cosine
            == pytest.approx(
                cosines[index_by_doc[doc_id], index_by_doc[related_doc_id]]
            )
        )
        rankings_by_doc[doc_id].append((-round(cosine, 9), related_doc_id))
        assert rank == len(rankings_by_doc[doc_id]) <= 5
    assert all(ranking == sorted(set(ranking)) for ranking in rankings_by_doc.values())
    assert (
        sum(row.cosine for row in recommendations)
        >= min_quality * np.sort(cosines)[:, -5:].sum()
    )


def test_related_documents_approximate_exact_top_k(spark, data_dir):
    recommendations = retrieval.approx_related_documents(spark, data_dir).collect()
    assert_recommendation_quality(
        fetch_sql_rows(data_dir, "FROM matrix_cells"), recommendations
    )


def test_search_depth_increases_when_terms_are_not_selective(spark, caplog):
    rng = Random(4)
    cells = [(term, doc, 1) for doc in range(600) for term in rng.sample(range(40), 6)]
    with caplog.at_level("INFO", related_documents.__module__):
        recommendations = related_documents(make_df(spark, cells)).collect()
    assert len(caplog.records) > 1
    assert_recommendation_quality(cells, recommendations)


@pytest.mark.parametrize("min_docs", [1, 3])
def test_cooccurrence_counts_are_exact_with_many_long_documents(
    spark, monkeypatch, min_docs
):
    monkeypatch.setattr(cooccurrence, "TERMS_PER_SLICE", 10)
    cells = generate_similar_documents()
    terms_by_doc = defaultdict(list)
    for term, doc, _ in sorted(cells):
        terms_by_doc[doc].append(term)
    pair_counts = Counter(
        pair for terms in terms_by_doc.values() for pair in combinations(terms, 2)
    )
    actual_df = cooccurrence.count_shared_documents(make_df(spark, cells), min_docs)
    expected = [
        (*pair, n_docs) for pair, n_docs in pair_counts.items() if n_docs >= min_docs
    ]
    assert to_multiset(
        actual_df.select("term_id_a", "term_id_b", "n_docs")
    ) == to_multiset(expected)


def test_neighbours_skip_out_of_vocabulary_words_but_never_cross_lines(spark):
    lines = [
        ("a/1", 1, "x ? y z"),
        ("a/1", 1, "x ? y z"),
        ("a/1", 2, "x"),
        ("a/1", 3, None),
    ]
    lexicon = make_lexicon(spark, terms=["x", "y", "z"])
    actual_df = neighbours.term_neighbours(
        make_df(spark, lines, "article_lines"), lexicon, reach=2
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, 2, 1, 2), (1, 3, 2, 2), (2, 3, 1, 2)]
    )


def reference_iterative_pruning(cells):
    while True:
        term_totals, doc_sizes = Counter(), Counter(doc for _, doc, _ in cells)
        for term, _, freq in cells:
            term_totals[term] += freq
        retained_cells = [
            cell
            for cell in cells
            if term_totals[cell[0]] >= 3 and doc_sizes[cell[1]] >= 3
        ]
        if retained_cells == cells:
            return cells
        cells = retained_cells


def test_pruning_long_chain_across_partitions_converges_in_few_passes(
    spark, monkeypatch
):
    chain_length = 2000
    calls = []
    original_fn = fixed_point._charged
    monkeypatch.setattr(
        fixed_point, "_charged", lambda *args: calls.append(1) or original_fn(*args)
    )
    core = [(term, doc, 1) for term in (-1, -2, -3) for doc in (-1, -2, -3)]
    chain = [
        cell
        for n in range(chain_length)
        for cell in ((-1, n, 1), (n, n, 1), (n + 1, n, 2))
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        remaining_df = fixed_point.prune_to_fixed_point(make_df(spark, core + chain))
    assert to_multiset(remaining_df) == to_multiset(core) and len(calls) < 12


def test_partial_pruning_cascades_preserve_remaining_cells(spark, monkeypatch):
    monkeypatch.setattr(fixed_point, "_PASSES_BETWEEN_CHAINS", 2)
    monkeypatch.setattr(fixed_point, "_MAX_LISTED_IDS", 20)
    rng = Random(8)
    doc_sizes = rng.choices([3, 4, 5], k=500)
    cells = [
        (term, doc, 1)
        for doc, n in enumerate(doc_sizes)
        for term in rng.sample(range(480), n)
    ]
    expected = reference_iterative_pruning(cells)
    assert 0 < len(expected) < 0.9 * len(cells)
    assert to_multiset(
        fixed_point.prune_to_fixed_point(make_df(spark, cells))
    ) == to_multiset(expected)


def test_fixed_point_pruning_handles_edge_case_rows_without_broadcasts(
    spark, awkward_dir, no_broadcasts
):
    cells = fetch_sql_rows(awkward_dir, f"WITH {sql.CELLS_CTE} FROM cells")
    assert to_multiset(matrix.prune_to_fixed_point(spark, awkward_dir)) == to_multiset(
        reference_iterative_pruning(cells)
    )
