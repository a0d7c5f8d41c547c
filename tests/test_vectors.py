"""Tests for cosine similarity over candidate document pairs."""

import numpy as np
import pytest

from termloom.operators.vectors import with_cosine
from termloom.plans.joins import LookupTable
from tests.support import make_df, settings, capture_stage_metrics


@pytest.mark.parametrize("plan", ["spark", "no_broadcasts"])
def test_low_fanout_pairs_are_shuffled_without_vectors(spark, request, plan):
    request.getfixturevalue(plan)
    dense_vectors = np.random.default_rng(0).random((200, 100))
    rows = [
        (doc_id, list(range(100)), weights)
        for doc_id, weights in enumerate(dense_vectors)
    ]
    vectors_df = make_df(
        spark, rows, "doc_id long, term_ids array<long>, weights array<double>"
    )
    pairs = [(a, b) for a in range(200) for b in range(10)]
    actual = []

    def collect_similarities():
        pairs_df = make_df(spark, pairs, "a long, b long")
        actual.extend(
            with_cosine(pairs_df, LookupTable(vectors_df, False), "a", "b").collect()
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_record_counts = [
            stage.shuffleWriteRecords()
            for stage in capture_stage_metrics(spark, collect_similarities)
        ]
    assert sorted(actual) == [
        (a, b, pytest.approx(dense_vectors[a] @ dense_vectors[b]), 100)
        for a, b in pairs
    ]
    assert shuffle_record_counts.count(len(pairs)) == (1 if plan == "spark" else 2)
