import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.llm.hard_negatives import index_segments, mine_hard_negatives
from termloom.llm.query_blocks import TopKAccumulator
from termloom.llm.segment_bounds import (
    Summarised,
    score_pairs_within_bounds,
    compute_segment_stats,
)
from tests.llm.support import add_conflicting_columns
from tests.support import to_multiset, make_df


def build_index(spark, rows):
    df = make_df(
        spark, rows, "vec_id long, label int, embedding array<double>"
    ).repartition(3)
    return index_segments(
        add_conflicting_columns(df, "id", "vector", "anchor", "means")
    )


def reference_hard_negatives(
    rows, anchor_stride, n_positives, n_negatives, min_percent
):
    rows = {(*row[:2], tuple(math.floor(256 * x) for x in row[2])) for row in rows}

    def get_top_k(hits, k):
        best_scores = {vec_id: score for score, vec_id in sorted(hits)}
        return sorted(best_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]

    for anchor_id, anchor_label, anchor in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        hits = {True: [], False: []}
        for vec_id, label, vector in rows:
            if vec_id != anchor_id and len(vector) == len(anchor):
                score = sum(x * y for x, y in zip(anchor, vector))
                hits[label == anchor_label].append((score, vec_id))
        for positive_id, positive_score in get_top_k(hits[True], n_positives):
            candidates = [
                hit
                for hit in hits[False]
                if min_percent * positive_score <= 100 * hit[0] <= 100 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                get_top_k(candidates, n_negatives), 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def build_summary(points):
    return Summarised.of(points, *compute_segment_stats(points))


def test_segment_stats_match_known_values():
    means, deviations = compute_segment_stats(np.array([[1, 3, 2, 2, 0, 4, 2, 2, 7]]))
    assert means.tolist() == [[2, 7, 2, 2, 2, 2, 7]]
    assert deviations[0] == pytest.approx([math.sqrt(10 / 8), 0, 1, 0, 2, 0, 0])


@given(
    st.integers(0, 2**32),
    st.integers(0, 150),
    st.sampled_from([1, 40, 2**26]),
    st.booleans(),
)
def test_bounds_never_prune_matches_in_zero_width_range(
    seed, dimension, max_abs, is_constant
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-max_abs, max_abs + 1, (12, 1 if is_constant else dimension))
    points = np.broadcast_to(points, (12, dimension))
    pair_indices = rng.integers(0, 12, 12)
    exact_scores = (points * points[pair_indices]).sum(axis=1)
    summary = build_summary(points)
    actual = set(
        zip(
            *score_pairs_within_bounds(
                summary, summary, np.ones((12, 12), bool), exact_scores, exact_scores
            )
        )
    )
    assert actual >= set(zip(range(12), pair_indices, exact_scores))


def test_bounds_prune_most_rows_outside_anchor_cluster():
    rng = np.random.default_rng(0)
    points = np.tile(rng.integers(-50, 50, (100, 64)), (10, 1))
    points += rng.integers(-5, 5, points.shape)
    self_scores = (points**2).sum(axis=1)
    summary = build_summary(points)
    scored = score_pairs_within_bounds(
        summary,
        summary,
        np.ones((1000, 1000), bool),
        self_scores * 8 // 10,
        self_scores,
    )[0]
    assert 0.005 < len(scored) / 1000**2 < 0.02


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2), st.integers(-4, 4), st.integers(-3, 3)))
    )
)
def test_top_k_is_independent_of_order_and_batching(batches):
    accumulator = TopKAccumulator(3, 2, -99)
    expected = set()
    for hits in batches:
        accumulator.offer(*np.array(hits, np.int64).reshape(-1, 3).T)
    for query in range(3):
        scores = {
            vec_id: score
            for hit_query, vec_id, score in sorted(sum(batches, []))
            if hit_query == query
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        expected |= {(query, vec_id, scores[vec_id]) for vec_id in ranked[:2]}
    assert to_multiset(zip(*accumulator.hits())) == to_multiset(expected)


@pytest.mark.parametrize(
    ("plan", "shape", "every", "settings", "block_bytes"),
    [
        ("spark", (1800, 3), 3, (2, 3, 95), 1 << 20),
        ("no_broadcasts", (400, 37), 9, (5, 5, 80), 1 << 14),
    ],
)
def test_triplets_match_brute_force(
    spark, request, plan, shape, every, settings, block_bytes
):
    request.getfixturevalue(plan)
    rng = np.random.default_rng(every)
    vectors = rng.normal(size=shape).round(1).tolist()
    rows = list(
        zip(range(-50, shape[0]), rng.integers(0, 4, shape[0]).tolist(), vectors)
    )
    is_anchor = F.col("id") % every == 0
    actual = to_multiset(
        mine_hard_negatives(build_index(spark, rows), is_anchor, *settings, block_bytes)
    )
    assert len(actual) > 500 and actual == to_multiset(
        reference_hard_negatives(rows, every, *settings)
    )


def test_handles_invalid_rows_ties_and_non_positive_scores(spark):
    invalid_rows = [
        (20, None, [1, 0]),
        (21, 1, None),
        (22, 1, [1, None]),
        (23, 1, [math.nan, 0]),
    ]
    invalid_rows += [(24, 0, [math.inf, 0]), (None, 1, [1, 0])]
    rows = [(n, n % 2, [1, 0]) for n in range(9)] + [(2, 0, [1, 0]), (2, 1, [0.9, 1])]
    rows += [(9, 2, [1, 1]), (10, 2, [-1, -1]), (11, 2, [0, 0]), (12, 3, [-1, 0])]
    rows += [(13, 0, [1, 2, 3]), (14, 0, []), (15, 0, []), (16, 1, [])]
    result_df = mine_hard_negatives(
        build_index(spark, rows + invalid_rows), F.lit(True), 2, 3
    )
    assert to_multiset(result_df) == to_multiset(
        reference_hard_negatives(rows, 1, 2, 3, 80)
    )


def test_returns_no_triplets_for_empty_input_or_no_anchors(spark):
    assert mine_hard_negatives(build_index(spark, []), F.lit(True)).collect() == []
    assert (
        mine_hard_negatives(build_index(spark, [(1, 1, [1])]), F.lit(False)).collect()
        == []
    )
